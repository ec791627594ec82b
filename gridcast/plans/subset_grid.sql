-- Grid rows inside the US box [58, -130, 24, -60] during 2024.
SELECT * FROM grid_hours
WHERE latitude BETWEEN 24 AND 58 AND longitude BETWEEN -130 AND -60
  AND time >= TIMESTAMP '2024-01-01' AND time < TIMESTAMP '2025-01-01'
