"""Plain-Python versions of the decoding and money rules, for brute-force checks."""

import json
import math
from decimal import ROUND_HALF_UP, Decimal

FIELDS = [
    "transactionId", "userId", "merchantId", "amount", "transactionTime", "transactionType", "location",
    "paymentMethod", "isInternational", "currency", "channel",
]


def decode(value: bytes | None) -> dict:
    """Decode one payload the way the contract states, with Python's json module."""
    empty = dict.fromkeys(FIELDS)
    if value is None:
        return empty
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in FIELDS:
        x = obj.get(f)
        if f == "amount":
            if isinstance(x, bool) or x is None:
                out[f] = None
            elif isinstance(x, (int, float)):
                out[f] = float(x)
            else:
                out[f] = float("nan") if x == "NaN" else None
        elif x is None or isinstance(x, str):
            out[f] = x
        elif isinstance(x, bool):
            out[f] = "true" if x else "false"
        else:
            out[f] = json.dumps(x)
    return out


def cents(x):
    if x is None or math.isnan(x) or math.isinf(x) or abs(x) >= 1e16:
        return None
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def money_sum(values):
    usable = [c for c in (cents(v) for v in values) if c is not None]
    return float(sum(usable)) if usable else None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b
