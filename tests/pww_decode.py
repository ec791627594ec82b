"""A small PWW decoder used only to check written files."""

from __future__ import annotations

import struct


def decode(data: bytes) -> dict:
    m1, m2, version = struct.unpack_from("<hhh", data, 0)
    first_day, last_day = struct.unpack_from("<dd", data, 6)
    box = struct.unpack_from("<dddd", data, 22)
    zero = struct.unpack_from("<h", data, 54)[0]
    times, step, stations = struct.unpack_from("<iii", data, 56)
    extra, variables = struct.unpack_from("<hh", data, 68)
    codes = list(struct.unpack_from("<8h", data, 72))
    byte_count = struct.unpack_from("<h", data, 88)[0]
    pos = 90
    time_list = []
    if step == 0:
        time_list = list(struct.unpack_from(f"<{times}d", data, pos))
        pos += 8 * times
    records = []
    for _ in range(stations):
        lat, lon, elev = struct.unpack_from("<ddh", data, pos)
        pos += 18
        labels = []
        for _label in range(3):
            end = data.index(b"\x00", pos)
            labels.append(data[pos:end].decode("ascii"))
            pos = end + 1
        records.append((lat, lon, elev, *labels))
    frames = []
    for _ in range(times):
        frames.append(data[pos:pos + variables * stations])
        pos += variables * stations
    return {
        "magic": (m1, m2), "version": version, "first_day": first_day, "last_day": last_day, "box": box,
        "zero": zero, "times": times, "step": step, "stations": stations, "extra": extra,
        "variables": variables, "codes": codes, "byte_count": byte_count, "time_list": time_list,
        "records": records, "frames": frames, "rest": len(data) - pos,
    }
