"""Chat formatting: heterogeneous conversation records in one training format.

Records come in many layouts: a prompt with a response, an instruction with an
input and an output, or a list of messages under various names. The nested
field paths that a record fills are joined and hashed; this fingerprint selects
a declarative mapping that turns the record into canonical turns. One table may
mix all layouts.

The formatted text marks every turn with control strings. Any control string
inside a role or a text, of this template or another common one, is escaped by
one more backslash after its first character, which ``unescape`` takes away. A mask beside the text says for
each turn how many characters stand before its text, how long the text is, and
whether the loss is taken over it (assistant turns only).

All of it is Spark SQL expressions. Missing roles and texts count as empty.
Records of an unknown layout give no turns and an empty text, and are marked by
``known`` being false. Fields that no layout names are ignored. Turns of a
conversation stored as rows are ordered by turn, then role and text, so ties
and repeated rows have one order; all are kept. A conversation is one output
row, so its turns are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"

#: What follows the first character of a control string.
CONTROL_AFTER = {"<": r"\|[A-Za-z_]+\|>|/?s>|</?SYS>>", r"\[": r"/?INST\]"}

#: Roles under the names used by some layouts.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Fields that ask (joined by an empty line) and fields that answer, in any pairing.
ASKING = [["prompt"], ["question"], ["instruction"], ["input"], ["instruction", "input"]]
ANSWERING = ["response", "completion", "answer", "output"]

#: Lists of messages, with the names of role and text; other fields may stand beside them.
LISTS = [("messages", "role", "content"), ("messages", "from", "value"),
         ("conversations", "from", "value"), ("conversations", "role", "content"),
         ("turns", "role", "text")]

#: Layouts: the fields a record fills, and its turns as role and fields, or as a list.
LAYOUTS = [({*asking, answering}, [("user", asking), ("assistant", [answering])])
           for asking in ASKING for answering in ANSWERING]
LAYOUTS += [({f"{column}[].{role}", f"{column}[].{text}"}, [(column, role, text)])
            for column, role, text in LISTS]
#: A prompt beside a list of messages repeats what the list says.
LAYOUTS += [({"prompt", f"{column}[].{role}", f"{column}[].{text}"}, [(column, role, text)])
            for column, role, text in LISTS]
LAYOUTS += [({"system", *paths}, [("system", ["system"]), *turns]) for paths, turns in LAYOUTS]
KNOWN_PATHS = set().union(*(paths for paths, _ in LAYOUTS))


def field_paths(field: T.StructField) -> list[str]:
    """Paths of the leaves below a column that some layout knows, ``[]`` standing
    for list elements."""
    def below(kind: T.DataType, path: str) -> list[str]:
        if isinstance(kind, T.ArrayType):
            return below(kind.elementType, f"{path}[]")
        if isinstance(kind, T.StructType):
            return [leaf for f in kind.fields for leaf in below(f.dataType, f"{path}.{f.name}")]
        return [path]
    return [path for path in below(field.dataType, field.name) if path in KNOWN_PATHS]


def fingerprint(records: DataFrame) -> Column:
    """Hash of the field paths that a record fills, in name order; only columns
    that some layout knows take part."""
    known = {path.split("[")[0] for path in KNOWN_PATHS}
    fields = sorted((f for f in records.schema.fields if f.name in known), key=lambda f: f.name)
    filled = [F.when(records[f.name].isNotNull(), ",".join(sorted(field_paths(f))))
              for f in fields]
    return F.xxhash64(F.concat_ws(",", *filled))


def canonical_turns(records: DataFrame) -> Column:
    """The record's turns as an array of (role, text), null if no layout fits."""
    chosen = F.lit(None).cast("array<struct<role string, text string>>")
    mark, empty = fingerprint(records), F.lit("")

    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))

    def renamed(role: Column) -> Column:
        for name, to in ROLE_NAMES.items():
            role = F.when(role == name, to).otherwise(role)
        return role

    def listed(column: str, role: str, text: str) -> Column:
        return F.transform(records[column], lambda item: turn(renamed(item[role]), item[text]))

    present = {path for field in records.schema.fields for path in field_paths(field)}
    for paths, mapping in LAYOUTS:
        if not paths <= present:
            continue
        turns = F.concat(*[
            listed(*part) if len(part) == 3 else
            F.array(turn(F.lit(part[0]), F.concat_ws(
                "\n\n", *[F.nullif(records[f], empty) for f in part[1]])))
            for part in mapping])
        # the columns' paths in name order, as in fingerprint()
        chosen = F.when(mark == F.xxhash64(F.lit(",".join(sorted(paths)))), turns).otherwise(chosen)
    return chosen


def escape(text: Column) -> Column:
    for first, rest in CONTROL_AFTER.items():
        text = F.regexp_replace(text, rf"(?<={first})\\*(?={rest})", r"\\$0")
    return text


def unescape(text: Column) -> Column:
    for first, rest in CONTROL_AFTER.items():
        text = F.regexp_replace(text, rf"(?<={first})\\(\\*)(?={rest})", "$1")
    return text


def format_records(records: DataFrame, key: str) -> DataFrame:
    """``key``, ``formatted``, ``mask`` and ``known`` for every record."""
    def written(turn: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        text = escape(turn["text"])
        return F.struct(head.alias("head"), text.alias("text"),
                        (turn["role"] == TRAINED_ROLE).alias("trained"))

    turns = records.select(key, F.transform(canonical_turns(records), written).alias("parts"))
    parts = F.coalesce("parts", F.array())
    return turns.select(
        key,
        F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
        .alias("formatted"),
        F.transform(parts, lambda p: F.struct(
            F.length(p["head"]).alias("before"), F.length(p["text"]).alias("length"),
            p["trained"].alias("trained"))).alias("mask"),
        F.col("parts").isNotNull().alias("known"))


def split_turns(formatted: Column) -> Column:
    """The formatted text cut before each turn."""
    return F.filter(F.split(formatted, r"(?=<\|turn\|>)"), lambda part: part != "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    def read(part: Column) -> Column:
        inside = F.substring(part, len(TURN) + 1, F.length(part) - len(TURN) - len(END))
        role = F.substring_index(inside, TEXT, 1)
        text = F.substring(inside, F.length(role) + len(TEXT) + 1, F.length(inside))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(split_turns(formatted), read)


def read_trained(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between the turns."""
    def read(part: Column, run: Column) -> Column:
        return F.when(run["trained"], unescape(F.substring(part, run["before"] + 1, run["length"]))
                      ).otherwise("")
    return F.array_join(F.zip_with(split_turns(formatted), mask, read), "")


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations stored as one row per turn, as records with a list of turns."""
    turn = F.struct("turn", "role", "text")
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def format_summary(formatted: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read back from its text and mask."""
    line = F.lit("\n")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_trained(F.col("formatted"), F.col("mask")).alias("trained"))
    told = F.array_join(F.transform(
        "turns", lambda turn: F.concat(turn["role"], line, turn["text"], line)), "")
    return read.select(
        F.col("conv_id").cast("long"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format turn rows (``conv_id``, ``turn``, ``role``, ``text``) and summarize."""
    return format_summary(format_records(gather_turns(rows), "conv_id"))
