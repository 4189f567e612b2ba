"""Chat training text from event logs.

A conversation is a log of events in sequence: a message opens, deltas stream
more of its text, an edit replaces the text and a regeneration starts it anew.
The log is folded into final messages, and those are rendered with marks for
turns.  Marks inside a text are escaped, so the rendering can be read back.
Everything is a column expression over one shuffle by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn reads <|role|>text</s>.
END = "</s>"
# What a text must not hold as such: the marks above and those of common chat
# templates.  A backslash after the first character hides them; one more is added
# where there are some already.
_MARK = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without any mark of a turn."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", "$1$2")


def _escape_role(role: Column) -> Column:
    # Behind the opening mark, a role's first character could end it as well.
    return F.regexp_replace(escape(role), r"(^|\|)(\\*)>", r"$1\\$2>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"(^|\|)\\(\\*)>", "$1$2>"))


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)``: the final messages of a log of ``(conv_id, seq, kind, role, text)``.

    ``kind`` is ``message`` (opens a message with its text; also when null),
    ``delta`` (adds text), ``edit`` (replaces the text) or ``regenerate`` (drops
    the text; deltas follow).  Events apply to the message opened last; those
    before the first message form message 0.  Null texts and roles count as
    empty.  Events with equal ``seq`` apply in the order of their kind, role and
    text.
    """
    kind = F.coalesce("kind", F.lit("message"))
    events = events.select("conv_id", "seq", kind.alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("seq", "kind", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumns({
        "at": F.count("*").over(order), "message": F.count_if(F.col("kind") == "message").over(order),
        "version": F.count_if(F.col("kind") != "delta").over(order)})
    parts = F.array_sort(F.collect_list(F.struct("at", "version", "text")))
    folded = events.groupBy("conv_id", "message").agg(F.min_by("role", "at").alias("role"), parts.alias("parts"), F.max("version").alias("last"))
    last = F.filter("parts", lambda p: p["version"] == F.col("last"))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, segments)`` for each conversation.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``:
    whether a model is trained on it.  That holds for the texts of
    ``trained_role``, not for the marks around them.
    """
    turn = F.struct("message", F.concat(F.lit("<|"), _escape_role(F.col("role")), F.lit("|>")).alias("opening"), escape(F.col("text")).alias("text"), (F.col("role") == trained_role).alias("loss"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(piece(t["opening"], F.lit(False)), piece(t["text"], t["loss"]), piece(F.lit(END), F.lit(False)))))
    rendered = turns.select("conv_id", segments.alias("segments"))
    return rendered.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_back(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a rendered conversation."""
    turns = F.split(formatted, END, -1)

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "|>", 1)
        return F.struct(_unescape_role(F.substr(role, F.lit(3))).alias("role"), unescape(F.substr(t, F.length(role) + 3)).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def digests(rendered: DataFrame) -> DataFrame:
    """Sizes and checksums of rendered conversations, computed from what a reader gets back.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)``: the first checksum covers role and text of each turn, a
    line break after either; the second all text that a model is trained on.
    """
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = rendered.select("conv_id", read_back(F.col("formatted")).alias("turns"), trained.alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rendered conversations from rows of ``(conv_id, turn, role, text)``, each row one turn in the order of ``turn``.

    Rows with equal turns are ordered by role and text, null turns come first,
    and repeated rows are turns of their own.  Other columns are ignored.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), F.col("role").cast("string"), F.col("text").cast("string"))
    return render(fold_events(events))
