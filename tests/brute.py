"""Plain-Python versions of the rules, used as references by the tests."""

import json
import re


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def tokens(text):
    if text is None:
        return []
    t = text.lower()
    if t == "":
        return [""]
    ws = re.findall(r"[a-z0-9_]+", t)
    if ws and not re.match(r"[a-z0-9_]", t):
        ws = [""] + ws
    return ws


def _no_constants(x):
    raise ValueError(x)


def strict_json(text):
    """(ok, value) for exactly one RFC 8259 JSON text."""
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except Exception:
        return False, None


def envelope_status(value):
    if value is None:
        return "null_value"
    ok, doc = strict_json(decode(value))
    if not ok or not isinstance(doc, (dict, list)):
        return "malformed"
    if isinstance(doc, list):
        return "root_array"
    if "header" not in doc or not (doc["header"] is None or isinstance(doc["header"], dict)):
        return "bad_header"
    if not isinstance(doc.get("Body"), list):
        return "bad_body"
    if any(e is None for e in doc["Body"]):
        return "null_element"
    return "ok"


def render(entry):
    if isinstance(entry, str):
        return entry
    return json.dumps(entry, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
