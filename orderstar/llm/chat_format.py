"""Formatting conversations of typed content parts as training text.

Every turn becomes ``### role: content</turn>`` and a line feed. Its content is
a list of parts: text is copied, while an image, a sound or a document becomes a
numbered placeholder, with its reference and the tokens it will expand to noted
beside the text. A backslash is put inside every control string that a text or
role itself holds, so the formatted text reads back exactly and no user can
forge a turn. The spans that a model learns from are the assistant's contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A content part. Parts of type text use text; the others use ref and their measures.
PART = "struct<type:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>"
LEARNED_ROLE = "assistant"
#: Tokens of an image tile of so many pixels a side, of a second of sound, and of a document page.
TILE_PIXELS, TILE_TOKENS, SECOND_TOKENS, PAGE_TOKENS = 512, 170, 25, 1000

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
#: Where a backslash follows: backslashes, and the first character of each control string.
_CONTROL = r"\\|#(?=##)|<(?=/turn>|\|)"


def escape(text: Column, more: str = "") -> Column:
    return F.regexp_replace(text, _CONTROL + more, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.?)", "$1")


def text_part(text: Column) -> Column:
    """A text as a content part; null counts as empty."""
    empty = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *(F.lit(None).cast(t).alias(n) for n, t in empty.items()))


def part_tokens(part: Column) -> Column:
    """The tokens that an attachment's placeholder expands to; 0 where its measures are missing."""
    tiles = lambda side: F.ceil(part[side] / TILE_PIXELS)
    tokens = (
        F.when(part["type"] == "image", tiles("width") * tiles("height") * TILE_TOKENS)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * SECOND_TOKENS))
        .when(part["type"] == "document", part["pages"] * PAGE_TOKENS)
    )
    return F.coalesce(tokens, F.lit(0)).cast("long")


def is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) != "text"


def visit_parts(parts: Column, before: Column) -> Column:
    """A turn's content: texts escaped, attachments as placeholders, numbered on from before.

    A number is the count of attachments up to the part, so the order of parts is kept.
    """

    def visit(part: Column, place: Column) -> Column:
        number = before + F.size(F.filter(F.slice(parts, 1, place + 1), is_attachment)) - 1
        placeholder = F.concat(F.lit("<|"), escape(part["type"], r"|:"), F.lit(":"), number.cast("string"), F.lit("|>"))
        return F.when(is_attachment(part), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))

    return F.array_join(F.transform(parts, visit), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, learned, attachments, attachment_tokens) for each conversation.

    turns has conv_id, turn, role and parts, an array of PART. Turns follow each
    other by turn; equal numbers by role and content. learned holds (start, length)
    of each assistant content in formatted, from 0, in characters. attachments
    holds (number, turn, type, ref, tokens) in order. A null role counts as empty, null
    parts as none.
    """
    row = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.filter("parts", lambda p: p.isNotNull()), F.array().cast(f"array<{PART}>")).alias("parts"),
    )
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    attached = F.flatten(F.transform("turns", lambda t: F.transform(F.filter(t["parts"], is_attachment), lambda p: F.struct(t["turn"].alias("turn"), p.alias("part")))))
    attachments = F.transform(
        attached,
        lambda a, i: F.struct(i.alias("number"), a["turn"].alias("turn"), a["part"]["type"].alias("type"), a["part"]["ref"].alias("ref"), part_tokens(a["part"]).alias("tokens")),
    )
    counts = F.transform("turns", lambda t: F.size(F.filter(t["parts"], is_attachment)))
    listed = listed.withColumns({"attachments": attachments, "counts": counts})

    def render(t: Column, i: Column) -> Column:
        before = F.when(F.size("attachments") == 0, F.lit(0)).otherwise(F.aggregate(F.slice("counts", 1, i), F.lit(0), lambda a, b: a + b))
        head = F.concat(F.lit(TURN_START), escape(t["role"], "|:"), F.lit(ROLE_END))
        return F.struct((t["role"] == LEARNED_ROLE).alias("learned"), head.alias("head"), visit_parts(t["parts"], before).alias("content"))

    rendered = listed.select("conv_id", "attachments", F.transform("turns", render).alias("turns"))
    sized = rendered.withColumn("formatted", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(TURN_END))), ""))
    nothing = F.array().cast("array<struct<start:int,length:int>>")
    state = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def advance(s: Column, t: Column) -> Column:
        start = s["at"] + F.length(t["head"])
        span = F.array(F.struct(start.alias("start"), F.length(t["content"]).alias("length")))
        spans = F.when(t["learned"], F.concat(s["spans"], span)).otherwise(s["spans"])
        return F.struct((start + F.length(t["content"]) + len(TURN_END)).alias("at"), spans.alias("spans"))

    learned = F.aggregate("turns", state, advance, lambda s: s["spans"])
    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    return sized.select("conv_id", "formatted", learned.alias("learned"), "attachments", tokens.alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted text; placeholders stay as they are."""
    pieces = F.split(formatted, TURN_END)
    whole = F.slice(pieces, 1, F.size(pieces) - 1)
    head = r"(?s)^### (.*?): (.*)$"  # a backslash follows every colon of a role

    def read(piece: Column) -> Column:
        return F.struct(unescape(F.regexp_extract(piece, head, 1)).alias("role"), unescape(F.regexp_extract(piece, head, 2)).alias("text"))

    return F.transform(whole, read)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text that the model learns from, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(learned, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (conv_id, turn, role, text), read the output back, and digest it."""
    done = format_conversations(turns.select("conv_id", "turn", "role", F.array(text_part(turns["text"])).alias("parts")))
    read = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("learned")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
