"""Plain-Python model of the payload decoders, used to check the Spark decoders row by row.

It follows the documented rules with the standard library's ``json`` and
``html`` modules, one payload at a time, which is simple and slow.
"""

from __future__ import annotations

import datetime as dt
import html
import json
import re
from decimal import Decimal, InvalidOperation

EPOCH = dt.datetime(1970, 1, 1)


def int_value(v, lo=-(2**31), hi=2**31 - 1):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    n = int(d)
    return n if lo <= n <= hi else None


def _loads(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def _text(v):
    """A JSON value as Spark reads it into a string field."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def division_rows(rows):
    out, rejects = [], []
    for url, fetched_at, body in rows:
        obj, ok = _loads(body)
        if not ok or not isinstance(obj, dict):
            rejects.append(("division", url, fetched_at))
            continue
        d = obj.get("division")
        if d is None:
            continue
        lg = d.get("league") if isinstance(d, dict) else None
        end = int_value(_text(d.get("endTime")), -(2**63), 2**63 - 1) if isinstance(d, dict) else None
        fields_ok = (
            isinstance(d, dict) and d.get("name") is not None and end is not None
            and d.get("year") is not None and d.get("week") is not None
            and isinstance(d.get("inProgress"), bool) and isinstance(lg, dict)
            and lg.get("code") is not None and lg.get("name") is not None
        )
        if not fields_ok:
            rejects.append(("division", url, fetched_at))
            continue
        end_time = EPOCH + dt.timedelta(seconds=end)
        out.append((
            url, fetched_at, url.rstrip("/").rsplit("/", 1)[-1], _text(d["name"])[1:], _text(lg["code"]),
            f"{_text(lg['name'])} - {_text(d['year'])} Week {_text(d['week'])}",
            end_time + dt.timedelta(seconds=1) - dt.timedelta(days=7), end_time, d["inProgress"],
        ))
    return out, rejects


_TAG = re.compile(r"<[A-Za-z][A-Za-z0-9]*((?:\s+[^\s\"'<>/=]+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'<>]+))?)*)\s*/?>")


def _attribute(body):
    for m in _TAG.finditer(body or ""):
        attrs = m.group(1)
        if re.search(r"\sid\s*=\s*[\"']?leagues-division[\"']?(?:\s|$)", attrs):
            a = re.search(r"\sdata-json\s*=\s*(?:\"([^\"]*)\"|'([^']*)')", attrs)
            if not a:
                return None
            return html.unescape(a.group(1) if a.group(1) is not None else a.group(2))
    return None


def standing_rows(rows):
    out, rejects = [], []
    for url, fetched_at, body in rows:
        attr = _attribute(body)
        obj, ok = _loads(attr)
        st = obj.get("divisionData", {}).get("standings") if ok and isinstance(obj, dict) and isinstance(obj.get("divisionData"), dict) else None
        entries = []
        good = isinstance(st, list)
        for e in st if good else []:
            stats = e.get("stats") if isinstance(e, dict) else None
            t = int_value(_text(stats.get("trophyCount"))) if isinstance(stats, dict) else None
            r = int_value(_text(stats.get("ranking"))) if isinstance(stats, dict) else None
            if not isinstance(e, dict) or e.get("username") is None or t is None or r is None:
                good = False
                break
            entries.append((_text(e["username"]), t, r))
        if not good:
            rejects.append(("standings", url, fetched_at))
            continue
        parts = url.rstrip("/").split("/")
        for u, t, r in entries:
            out.append((url, fetched_at, parts[-2], parts[-1], u, t, r))
    return out, rejects


def _first(pattern, text):
    if text is None:
        return None
    found = re.findall(pattern, text)
    return found[0] if found else None


def game_rows(rows):
    out, rejects = [], []
    for url, fetched_at, body in rows:
        obj, ok = _loads(body)
        if not ok or not isinstance(obj, dict):
            rejects.append(("games", url, fetched_at))
            continue
        games = obj.get("games")
        if games is None:
            continue
        if not isinstance(games, list):
            rejects.append(("games", url, fetched_at))
            continue
        parsed, good = [], True
        for g in games:
            if not isinstance(g, dict):
                good = False
                break
            w, b = g.get("white") or {}, g.get("black") or {}
            end = int_value(_text(g.get("end_time")), -(2**63), 2**63 - 1)
            wr, br = int_value(_text(w.get("rating"))), int_value(_text(b.get("rating")))
            if g.get("uuid") is None or end is None or wr is None or br is None:
                good = False
                break
            pgn = g.get("pgn")
            op = _first(r'\[ECOUrl "[^"\n]*?/openings/(.*)"\]', pgn)
            parsed.append((
                url, fetched_at, re.search(r"/player/([^/]*)/", url).group(1), _text(g["uuid"]), _text(g.get("url")),
                _text(w.get("username")), wr, _text(w.get("result")), _text(b.get("username")), br, _text(b.get("result")),
                _text(g.get("time_control")), _text(g.get("time_class")), _text(g.get("rules")),
                EPOCH + dt.timedelta(seconds=end), op.replace("-", " ") if op is not None else None,
                _first(r'\[ECO "(.*)"\]', pgn),
            ))
        if not good:
            rejects.append(("games", url, fetched_at))
            continue
        out.extend(parsed)
    return out, rejects
