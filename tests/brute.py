"""Plain-Python statements of the rules, used as oracles on small inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import struct

import regex

_TOKEN = regex.compile(r"(?V1)\p{Han}|[[\p{L}\p{N}]--\p{Han}]+")
_NUMBER = regex.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def is_han(token):
    return regex.fullmatch(r"\p{Han}", token) is not None


def tokens(s):
    return None if s is None else _TOKEN.findall(s.lower())


def key(s):
    if s is None:
        return None
    b = s.encode("utf-8")
    return s if len(b) <= 512 else hashlib.sha256(b).hexdigest()


def number(s):
    if s is None:
        return None
    t = s.strip()
    if not _NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def integer(s):
    v = number(s)
    if v is None:
        return None
    i = math.trunc(v)
    return i if -(2**31) <= i < 2**31 else None


def float32(s):
    v = number(s)
    if v is None:
        return None
    f = struct.unpack("f", struct.pack("f", v))[0] if abs(v) <= 3.4028234663852886e38 else None
    return f


def boolean(s):
    return {"true": True, "false": False}.get(s) if s is not None else None


def date(s):
    if s is None:
        return None
    for fmt, n in (("%Y-%m-%d %H:%M:%S", 19), ("%Y-%m-%d", 10)):
        if len(s) == n and regex.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", s):
            try:
                return dt.datetime.strptime(s, fmt).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                return None
    if regex.fullmatch(r"[0-9]+", s):
        ms = int(s)
        if ms <= 253402300799999:
            return _EPOCH + dt.timedelta(milliseconds=ms)
    return None
