"""Brute-force references for the IP jobs, built on the ipaddress module."""

from __future__ import annotations

import ipaddress
import re

ADDR = r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})"


def clean(line):
    if line is None:
        return ""
    return line.replace(" ", "").replace("--", "-").strip()


def _val(parts):
    return (int(parts[0]) << 24) | (int(parts[1]) << 16) | (int(parts[2]) << 8) | int(parts[3])


def parse_spec(line):
    """(lo, hi, error) or None for an empty line."""
    s = clean(line)
    if not s:
        return None
    m1 = re.fullmatch(ADDR, s, re.ASCII)
    m2 = re.fullmatch(ADDR + r"/(\d{1,2})", s, re.ASCII)
    m3 = re.fullmatch(ADDR + r"-(\d{1,3})", s, re.ASCII)
    m4 = re.fullmatch(ADDR + "-" + ADDR, s, re.ASCII)
    if m1:
        o = m1.groups()
        if max(map(int, o)) > 255:
            return (None, None, "bad_octet")
        v = _val(o)
        return (v, v, None)
    if m2 and int(m2.group(5)) <= 32:
        o = m2.groups()[:4]
        if max(map(int, o)) > 255:
            return (None, None, "bad_octet")
        m = int(m2.group(5))
        size = 1 << (32 - m)
        lo = _val(o) // size * size
        return (lo, lo + size - 1, None)
    if m2 or m3 or m4:
        if m4:
            a, b = m4.groups()[:4], m4.groups()[4:]
        else:
            g = (m2 or m3).groups()
            a, b = g[:4], (g[0], g[1], g[2], g[4])
        if max(map(int, a + b)) > 255:
            return (None, None, "bad_octet")
        lo, hi = _val(a), _val(b)
        if hi < lo:
            return (None, None, "reversed")
        if lo % 256 == 1:
            lo -= 1
        if hi % 256 == 254:
            hi += 1
        return (lo, hi, None)
    return (None, None, "bad_format")


def collapse(intervals):
    """{list: [(network text, lo, hi)]} from {list: [(lo, hi)]}."""
    out = {}
    for name, ivs in intervals.items():
        nets = []
        for lo, hi in ivs:
            nets.extend(ipaddress.summarize_address_range(ipaddress.IPv4Address(lo),
                                                          ipaddress.IPv4Address(hi)))
        merged = list(ipaddress.collapse_addresses(nets))
        out[name] = [(str(n), int(n.network_address), int(n.broadcast_address)) for n in merged]
    return out


def parse_block(text, addresses_only=False):
    if text is None:
        return None
    t = text.strip()
    if not t or any(c.isspace() for c in t):
        return None
    try:
        if "/" in t:
            if addresses_only:
                return None
            return ipaddress.ip_network(t, strict=False)
        ip = ipaddress.ip_address(t)
        return ipaddress.ip_network(f"{ip}/{ip.max_prefixlen}")
    except ValueError:
        return None
