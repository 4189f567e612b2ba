"""Decoders for landed payloads: division search responses, standings pages, game archives.

Each payload table is ``(url, fetched_at, body)``.  Bodies are parsed with
partial JSON schemas, so only the fields that are used are materialized.
Every value that must be an integer is read as text and validated, which
accepts both JSON numbers and numeric text.  Rows that cannot be decoded are
returned by the matching ``*_rejects`` function instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens.functions import epoch_seconds_to_ts, first_capture, html_unescape, int_valued, let

# Seconds in a league week; a week ends one second before the next begins.
WEEK_SECONDS = 7 * 24 * 3600

_CORRUPT = "_corrupt"
_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def _envelope(field: str) -> T.StructType:
    """Top-level schema that keeps one field as raw JSON text and flags bad JSON."""
    return T.StructType([T.StructField(field, T.StringType()), T.StructField(_CORRUPT, T.StringType())])


def _parsed(body: Column, schema: T.StructType) -> Column:
    """The body's object; NULL unless the whole body is one JSON object.

    The parser stops after the first value, so the body is read as the only
    element of a list that a checksum of the body follows.  A body that closes the
    list itself hides the checksum, as what it puts there cannot hold its own.
    """
    wrapped = T.StructType([T.StructField("only", T.ArrayType(schema)), T.StructField("checksum", T.LongType()), T.StructField(_CORRUPT, T.StringType())])

    def parse(text: Column) -> Column:
        parsed = F.from_json(F.concat(F.lit('{"only":['), text, F.lit('],"checksum":'), F.xxhash64(text).cast("string"), F.lit("}")), wrapped, _PARSE_OPTIONS)
        whole = lambda p: F.when(p[_CORRUPT].isNull() & (F.size(p["only"]) == 1) & (p["checksum"] == F.xxhash64(text)), F.get(p["only"], 0))
        return let(parsed, whole)

    return let(body, parse)


def _is_json(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def _is_object(raw: Column) -> Column:
    return F.ltrim(raw).startswith("{")


def _is_array(raw: Column) -> Column:
    return F.ltrim(raw).startswith("[")


def last_path_segment(url: Column, from_end: int = 0) -> Column:
    """The last (``from_end=0``) or an earlier path segment of a URL."""
    pattern = r"/([^/?#]+)" + r"/[^/?#]+" * from_end + r"/?(?:[?#].*)?$"
    return first_capture(url, pattern)


# Division search responses ---------------------------------------------------

_DIVISION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("endTime", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("week", T.StringType()),
    T.StructField("inProgress", T.StringType()),
    T.StructField("promotionZone", T.StringType()),
    T.StructField("demotionZone", T.StringType()),
    T.StructField("league", T.StructType([
        T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
    ])),
])


def _json_bool(raw: Column) -> Column:
    return F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))


def _division_parts(payloads: DataFrame) -> DataFrame:
    """Payloads with ``_d``: the decoded division struct plus ``ok`` and ``reject`` flags."""

    def decode(env: Column) -> Column:
        raw = env["division"]
        d = F.when(_is_object(raw), F.from_json(raw, _DIVISION))
        end = int_valued(d["endTime"], "bigint")
        active = _json_bool(d["inProgress"])
        complete = (
            d.isNotNull() & d["name"].isNotNull() & end.isNotNull() & d["year"].isNotNull()
            & d["week"].isNotNull() & active.isNotNull() & d["league"]["code"].isNotNull()
            & d["league"]["name"].isNotNull()
        )
        ok = _is_json(env) & complete
        no_league = _is_json(env) & raw.isNull()
        return F.struct(
            F.coalesce(ok, F.lit(False)).alias("ok"),
            F.coalesce(~ok & ~no_league, F.lit(True)).alias("reject"),
            d["name"].alias("name"), end.alias("end"), active.alias("active"),
            d["year"].alias("year"), d["week"].alias("week"), d["league"].alias("league"),
            d["promotionZone"].alias("promotion"), d["demotionZone"].alias("demotion"),
        )

    return payloads.withColumn("_d", let(_parsed(F.col("body"), _envelope("division")), decode))


def decode_divisions(payloads: DataFrame) -> DataFrame:
    """One row per decodable division search response, repeats kept.

    ``id`` drops the type letter of the division name; the week starts one
    second after the previous week's end.
    """
    p = _division_parts(payloads).filter(F.col("_d.ok"))
    d = F.col("_d")
    return p.select(
        "url", "fetched_at",
        last_path_segment(F.col("url")).alias("username"),
        F.substring(d["name"], 2, 1 << 30).alias("id"),
        d["league"]["code"].alias("level"),
        F.format_string("%s - %s Week %s", d["league"]["name"], d["year"], d["week"]).alias("description"),
        epoch_seconds_to_ts(d["end"] + F.lit(1 - WEEK_SECONDS)).alias("start_time"),
        epoch_seconds_to_ts(d["end"]).alias("end_time"),
        d["active"].alias("is_active"),
    )


def division_fields_with_body(payloads: DataFrame) -> DataFrame:
    """Decoded division fields per payload, with ``fetched_at`` and ``body`` to rank payloads of one id."""
    p = _division_parts(payloads).filter(F.col("_d.ok"))
    d = F.col("_d")
    return p.select(
        F.substring(d["name"], 2, 1 << 30).alias("id"),
        d["league"]["code"].alias("level"),
        F.format_string("%s - %s Week %s", d["league"]["name"], d["year"], d["week"]).alias("description"),
        epoch_seconds_to_ts(d["end"] + F.lit(1 - WEEK_SECONDS)).alias("start_time"),
        epoch_seconds_to_ts(d["end"]).alias("end_time"),
        d["active"].alias("is_active"),
        "fetched_at", "body",
    )


def zone_sizes(payloads: DataFrame) -> DataFrame:
    """Per division id, how many players are promoted and demoted, by its latest payload.

    Payloads fetched at the same time are ordered by body; a size that is missing
    or not an integer is 0.
    """
    p = _division_parts(payloads).filter(F.col("_d.ok"))
    size = lambda c: F.coalesce(int_valued(F.col(f"_d.{c}")), F.lit(0)).alias(c)
    latest = F.max_by(F.struct(size("promotion"), size("demotion")), F.struct("fetched_at", "body"))
    return p.groupBy(F.substring(F.col("_d.name"), 2, 1 << 30).alias("division")).agg(latest.alias("_s")).select("division", "_s.*")


def division_rejects(payloads: DataFrame) -> DataFrame:
    """Division responses that are not JSON or describe a division incompletely.

    A body whose ``division`` is missing or null means the player is in no
    league; it is neither decoded nor rejected.
    """
    return _division_parts(payloads).filter(F.col("_d.reject")).select(
        F.lit("division").alias("kind"), "url", "fetched_at"
    )


# Standings pages -----------------------------------------------------------

# Attributes of one start tag, with quoted values that may hold any character but their quote.
_ATTRS = r"""(?:\s+[^\s"'<>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'<>]+))?)*"""
# Comments, scripts and styles are taken whole, so tags written inside them are not found.
_START_TAG = (
    r"(?s)<!--.*?(?:-->|$)|<(?i:script)\b.*?</(?i:script)|<(?i:style)\b.*?</(?i:style)|<[A-Za-z][A-Za-z0-9-]*(" + _ATTRS + r")\s*/?>"
)
_DIVISION_ID = r"""\s(?i:id)\s*=\s*(?:"leagues-division"|'leagues-division'|leagues-division(?:\s|$))"""
_DATA_JSON = r"""\s(?i:data-json)\s*=\s*(?:"([^"]*)"|'([^']*)')"""

_STANDINGS_ENVELOPE = T.StructType([
    T.StructField("divisionData", T.StructType([T.StructField("standings", T.StringType())])),
    T.StructField(_CORRUPT, T.StringType()),
])
_ENTRY = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("stats", T.StructType([
        T.StructField("trophyCount", T.StringType()), T.StructField("ranking", T.StringType()),
    ])),
])


def division_data_json(body: Column) -> Column:
    """Decoded ``data-json`` attribute of the element with id ``leagues-division``, or NULL."""
    tags = F.regexp_extract_all(body, F.lit(_START_TAG), F.lit(1))
    tag = F.get(F.filter(tags, lambda a: a.rlike(_DIVISION_ID)), 0)
    raw = let(tag, lambda t: F.coalesce(first_capture(t, _DATA_JSON, 1), first_capture(t, _DATA_JSON, 2)))
    return html_unescape(raw)


def _valid_entry(e: Column) -> Column:
    return (
        e.isNotNull() & e["username"].isNotNull()
        & int_valued(e["stats"]["trophyCount"]).isNotNull()
        & int_valued(e["stats"]["ranking"]).isNotNull()
    )


def _standing_parts(pages: DataFrame) -> DataFrame:
    """Pages with ``_d``: ``ok`` and the parsed ``entries`` of the standings list."""

    def decode(env: Column) -> Column:
        raw = env["divisionData"]["standings"]
        entries = F.when(
            _is_json(env) & _is_array(raw),
            F.transform(F.from_json(raw, T.ArrayType(T.StringType())), lambda e: F.from_json(e, _ENTRY)),
        )
        return let(entries, lambda es: F.struct(
            F.coalesce(es.isNotNull() & F.forall(es, _valid_entry), F.lit(False)).alias("ok"),
            es.alias("entries"),
        ))

    env = _parsed(division_data_json(F.col("body")), _STANDINGS_ENVELOPE)
    return pages.withColumn("_d", let(env, decode))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages reduced to ``url, fetched_at, _d`` (decoding flag and entries), without the body.

    Jobs that need both the rows and the rejects checkpoint this, so each page
    is parsed once.
    """
    return _standing_parts(pages).select("url", "fetched_at", "_d")


def decode_standings(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per standings entry of each decodable page; a page landed twice counts twice."""
    parsed = parsed if parsed is not None else _standing_parts(pages)
    p = parsed.select(
        "url", "fetched_at",
        F.explode(F.when(F.col("_d.ok"), F.col("_d.entries"))).alias("_e"),
    )
    return p.select(
        "url", "fetched_at",
        last_path_segment(F.col("url"), 1).alias("level"),
        last_path_segment(F.col("url")).alias("division"),
        F.col("_e.username").alias("username"),
        int_valued(F.col("_e.stats.trophyCount")).alias("trophy"),
        int_valued(F.col("_e.stats.ranking")).alias("ranking"),
    )


def standings_rejects(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Pages without the element, with an attribute that is not JSON, or with a bad entry."""
    parsed = parsed if parsed is not None else _standing_parts(pages)
    return parsed.filter(~F.col("_d.ok")).select(
        F.lit("standings").alias("kind"), "url", "fetched_at"
    )


def page_entry_counts(pages: DataFrame) -> DataFrame:
    """Pages with ``_decoded`` (0/1) and ``_n_entries`` columns, for monitoring."""
    p = _standing_parts(pages)
    return p.select(
        "url", "fetched_at",
        F.col("_d.ok").cast("int").alias("_decoded"),
        F.when(F.col("_d.ok"), F.size("_d.entries")).otherwise(0).cast("bigint").alias("_n_entries"),
    )


# Game archives --------------------------------------------------------------

_SIDE = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("result", T.StringType()),
])
_GAME = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("pgn", T.StringType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("time_class", T.StringType()),
    T.StructField("rules", T.StringType()),
    T.StructField("white", _SIDE),
    T.StructField("black", _SIDE),
])
_ARCHIVE = T.StructType([
    T.StructField("games", T.ArrayType(_GAME)),
    T.StructField(_CORRUPT, T.StringType()),
])

# First ECO tag of a PGN, matched within one line up to its last '"]'.
ECO_TAG = r'\[ECO "(.*)"\]'
# First ECOUrl tag; the opening slug is what follows '/openings/'.
ECO_URL_TAG = r'\[ECOUrl "[^"\n]*?/openings/(.*)"\]'
# Clock left after a move: hours, minutes and seconds, with or without a fraction.
CLOCK = r"\[%clk (\d{1,4}):(\d{1,2}):(\d{1,2}(?:\.\d{1,6})?)\]"
# The player of an archive address: the segment after '/player/'.
ARCHIVE_PLAYER = r"/player/([^/]*)/"


def opening_code(pgn: Column) -> Column:
    """Value of the first ECO tag; ``''`` for an empty tag, NULL without one."""
    return first_capture(pgn, ECO_TAG)


def opening_name(pgn: Column) -> Column:
    """Slug of the first ECOUrl tag with hyphens as spaces; NULL without one."""
    return F.replace(first_capture(pgn, ECO_URL_TAG), F.lit("-"), F.lit(" "))


def last_clocks(pgn: Column) -> Column:
    """``(n, left)``: how many clocks the moves carry, and the last two added up in seconds.

    Clocks belong to both sides in turn, so the last two are each side's last one.
    """
    part = lambda group: F.slice(F.reverse(F.regexp_extract_all(pgn, F.lit(CLOCK), F.lit(group))), 1, 2)
    total = lambda group: F.aggregate(part(group), F.lit(0).cast("decimal(20,6)"), lambda a, x: (a + x.cast("decimal(12,6)")).cast("decimal(20,6)"))
    left = (total(1) * 3600 + total(2) * 60 + total(3)).cast("decimal(20,6)")
    return F.struct(F.regexp_count(pgn, F.lit(CLOCK)).alias("n"), left.alias("left"))


def archive_player(url: Column) -> Column:
    return first_capture(url, ARCHIVE_PLAYER)


def _valid_game(g: Column) -> Column:
    return (
        g.isNotNull() & g["uuid"].isNotNull()
        & int_valued(g["end_time"], "bigint").isNotNull()
        & int_valued(g["white"]["rating"]).isNotNull()
        & int_valued(g["black"]["rating"]).isNotNull()
    )


def _archive_parts(archives: DataFrame) -> DataFrame:
    """Archives with ``_d``: ``ok`` and the parsed ``games`` list (NULL without a games key)."""

    def decode(env: Column) -> Column:
        games = env["games"]
        ok = _is_json(env) & (games.isNull() | F.forall(games, _valid_game))
        return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), games.alias("games"))

    return archives.withColumn("_d", let(_parsed(F.col("body"), _ARCHIVE), decode))


def parsed_archives(archives: DataFrame) -> DataFrame:
    """Archives reduced to ``url, fetched_at, _d`` (decoding flag and games), without the body.

    Games have their opening in place of their moves, which are most of an archive.
    """
    tagged = lambda g: g.withField("opening", opening_name(g["pgn"])).withField("opening_code", opening_code(g["pgn"])).dropFields("pgn")
    games = F.when(F.col("_d.ok"), F.transform("_d.games", tagged))
    return _archive_parts(archives).select("url", "fetched_at", F.struct("_d.ok", games.alias("games")).alias("_d"))


def decode_games(archives: DataFrame, parsed: DataFrame | None = None, clocks: bool = False) -> DataFrame:
    """One row per archived game of each decodable archive, repeats kept; ``clocks`` adds its ``last_clocks``."""
    g = F.col("_g")
    opening, code = (opening_name(g["pgn"]), opening_code(g["pgn"])) if parsed is None else (g["opening"], g["opening_code"])
    parsed = parsed if parsed is not None else _archive_parts(archives)
    p = parsed.select(
        "url", "fetched_at", F.explode(F.when(F.col("_d.ok"), F.col("_d.games"))).alias("_g")
    )
    return p.select(
        "url", "fetched_at",
        archive_player(F.col("url")).alias("username"),
        g["uuid"].alias("id"),
        g["url"].alias("game_url"),
        g["white"]["username"].alias("white_username"),
        int_valued(g["white"]["rating"]).alias("white_rating"),
        g["white"]["result"].alias("white_result"),
        g["black"]["username"].alias("black_username"),
        int_valued(g["black"]["rating"]).alias("black_rating"),
        g["black"]["result"].alias("black_result"),
        g["time_control"].alias("time_control"),
        g["time_class"].alias("time_class"),
        g["rules"].alias("rules"),
        epoch_seconds_to_ts(int_valued(g["end_time"], "bigint")).alias("end_time"),
        opening.alias("opening"),
        code.alias("opening_code"),
        *([last_clocks(g["pgn"]).alias("clocks")] if clocks else []),
    )


def archive_rejects(archives: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Archives that are not JSON or hold a game without id, end time or integer ratings."""
    parsed = parsed if parsed is not None else _archive_parts(archives)
    return parsed.filter(~F.col("_d.ok")).select(
        F.lit("games").alias("kind"), "url", "fetched_at"
    )


def payload_rejects(division_payloads: DataFrame, standings_pages: DataFrame, game_archives: DataFrame) -> DataFrame:
    """Quarantine of every landed row that cannot be decoded, of all three kinds."""
    return (
        division_rejects(division_payloads)
        .unionByName(standings_rejects(standings_pages))
        .unionByName(archive_rejects(game_archives))
    )


def opening_tags(decoded_games: DataFrame) -> DataFrame:
    """Opening code and name per distinct archived game, from the earliest copy."""
    copy = F.struct("opening_code", "opening")
    order = F.struct("fetched_at", "url")
    t = decoded_games.groupBy("id").agg(F.min_by(copy, order).alias("_t"))
    return t.select("id", F.col("_t.opening_code").alias("opening_code"), F.col("_t.opening").alias("opening"))
