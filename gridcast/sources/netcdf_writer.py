"""A small classic NetCDF encoder for grid files.

``encode_classic(dims, variables, attrs)`` returns the bytes of a CDF-1 or
CDF-2 file. ``dims`` is a list of (name, length), length None for the one
unlimited (record) dimension. Each variable is a dict with ``name``,
``dims`` (names), ``dtype`` (a big-endian NumPy type: >i1, >i2, >i4, >f4,
>f8), ``data`` (an array shaped by its dimensions) and optional ``attrs``.
Attribute values are text, Python int or float, or NumPy scalars or arrays
whose type they keep.
"""

from __future__ import annotations

import struct

import numpy as np

TYPE_CODES = {">i1": 1, ">i2": 3, ">i4": 4, ">f4": 5, ">f8": 6}


def _pad(b: bytes) -> bytes:
    return b + b"\x00" * ((4 - len(b) % 4) % 4)


def _name(s: str) -> bytes:
    raw = s.encode("utf-8")
    return struct.pack(">i", len(raw)) + _pad(raw)


def _attr(name: str, value) -> bytes:
    if isinstance(value, str):
        raw = value.encode("utf-8")
        return _name(name) + struct.pack(">ii", 2, len(raw)) + _pad(raw)
    if isinstance(value, (bool, int)) and not isinstance(value, np.generic):
        arr = np.asarray([value], dtype=">i4")
    elif isinstance(value, float):
        arr = np.asarray([value], dtype=">f8")
    else:
        arr = np.atleast_1d(np.asarray(value))
        arr = arr.astype(arr.dtype.newbyteorder(">"))
    code = TYPE_CODES[arr.dtype.str]
    return _name(name) + struct.pack(">ii", code, arr.size) + _pad(arr.tobytes())


def _attr_list(attrs: dict) -> bytes:
    if not attrs:
        return b"\x00" * 8
    return struct.pack(">ii", 0x0C, len(attrs)) + b"".join(_attr(k, v) for k, v in attrs.items())


def encode_classic(dims, variables, attrs=None, version: int = 2) -> bytes:
    names = [d for d, _n in dims]
    record = next((i for i, (_d, n) in enumerate(dims) if n is None), None)
    arrays = [np.ascontiguousarray(np.asarray(v["data"], dtype=v["dtype"])) for v in variables]
    is_rec = [record is not None and bool(v["dims"]) and names.index(v["dims"][0]) == record for v in variables]
    numrecs = next((a.shape[0] for a, r in zip(arrays, is_rec) if r), 0)
    rec_count = sum(is_rec)

    def slab_bytes(a, rec):
        n = (a[:1].nbytes if rec else a.nbytes) if a.size else 0
        return n if rec and rec_count == 1 else n + (4 - n % 4) % 4

    def header(begins):
        out = b"CDF" + bytes([version]) + struct.pack(">i", numrecs)
        out += struct.pack(">ii", 0x0A, len(dims)) + b"".join(
            _name(d) + struct.pack(">i", 0 if n is None else n) for d, n in dims
        )
        out += _attr_list(attrs or {})
        out += struct.pack(">ii", 0x0B, len(variables))
        for v, a, rec, begin in zip(variables, arrays, is_rec, begins):
            vsize = a[:1].nbytes if rec else a.nbytes
            vsize += (4 - vsize % 4) % 4
            out += _name(v["name"]) + struct.pack(">i", len(v["dims"]))
            out += b"".join(struct.pack(">i", names.index(d)) for d in v["dims"])
            out += _attr_list(v.get("attrs", {}))
            out += struct.pack(">ii", TYPE_CODES[a.dtype.str], vsize)
            out += struct.pack(">q" if version == 2 else ">i", begin)
        return out

    pos = len(header([0] * len(variables)))
    begins = [0] * len(variables)
    for i, (a, rec) in enumerate(zip(arrays, is_rec)):
        if not rec:
            begins[i], pos = pos, pos + slab_bytes(a, False)
    for i, (a, rec) in enumerate(zip(arrays, is_rec)):
        if rec:
            begins[i], pos = pos, pos + slab_bytes(a, True)
    body = [header(begins)]
    for a, rec in zip(arrays, is_rec):
        if not rec:
            body.append(a.tobytes() + b"\x00" * (slab_bytes(a, False) - a.nbytes))
    for r in range(numrecs):
        for a, rec in zip(arrays, is_rec):
            if rec:
                body.append(a[r:r + 1].tobytes() + b"\x00" * (slab_bytes(a, True) - a[r:r + 1].nbytes))
    return b"".join(body)
