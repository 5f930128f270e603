"""Conversations as training text, with attachments as placeholders.

A turn's content is a list of typed parts. A visitor gives each part its text:
prose is written out, an image, sound or document becomes a placeholder that
the model's input layer later expands to a known number of tokens. Markers that
steer a model (turn marks, placeholders, those of common chat formats) are
altered where they stand inside somebody's words, so nobody can fake a turn;
``restored`` takes the change back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.common import bound_batches

START, SAYS, END = "<|start|>", "<|message|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings that no text may bring in: ours and those of widespread chat formats.
CONTROL = (START, SAYS, END, *PLACEHOLDERS.values(), "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>",
           "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# A control string with any number of backslashes after its first character.
# Escaping adds one and restoring takes one away, so texts that already hold
# such strings with backslashes come back right too.
_INSIDE = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
_ESCAPE = rf"([<\[])(\\*)({_INSIDE})"
_RESTORE = rf"([<\[])\\(\\*)({_INSIDE})"

#: A conversation's content parts: ``kind`` is text, image, audio or document.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"


def escaped(text: Column) -> Column:
    """``text`` without control strings; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ESCAPE, r"$1\\$2$3")


def restored(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(_RESTORE, r"\1\2\3", text)


@dataclass(frozen=True)
class PartVisitor:
    """What each kind of part becomes: text, the attachment's reference, and the tokens it expands to.

    One method per kind; subclasses change how a model counts or shows it.
    Sizes that are null count as none, so an attachment takes one token at least.
    """

    patch: int = 14
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return self.flat(escaped(part["text"]))

    def image(self, part: Column) -> Column:
        return self.attachment("image", part, F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch))

    def audio(self, part: Column) -> Column:
        return self.attachment("audio", part, F.ceil(part["seconds"] * self.audio_tokens_per_second))

    def document(self, part: Column) -> Column:
        return self.attachment("document", part, part["pages"] * self.tokens_per_page)

    def attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        return self.flat(F.lit(PLACEHOLDERS[kind]), F.lit(kind), part["ref"], F.greatest(tokens.cast("long"), F.lit(1)))

    @staticmethod
    def flat(text: Column, kind: Column | None = None, ref: Column | None = None, tokens: Column | None = None) -> Column:
        return F.struct(text.alias("text"), (F.lit(None) if kind is None else kind).cast("string").alias("kind"),
                        (F.lit(None) if ref is None else ref).cast("string").alias("ref"),
                        (F.lit(None) if tokens is None else tokens).cast("long").alias("tokens"))

    def visit(self, part: Column) -> Column:
        """A part by its kind; other kinds and null are read as text."""
        kind = F.lower(part["kind"])
        return (F.when(kind == "image", self.image(part)).when(kind == "audio", self.audio(part))
                .when(kind == "document", self.document(part)).otherwise(self.text(part)))


def text_parts(text: str) -> Column:
    """A text column as content of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), *[
        F.lit(None).cast(t).alias(n) for n, t in
        (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One training text per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    * ``formatted``: each turn as start mark, role, message mark, content, end mark.
    * ``loss``: where the assistant's words stand in it (``start``, ``end``; code
      points, end exclusive), the only places to learn from.
    * ``attachments``: the placeholders in order: ``kind``, ``ref`` and ``tokens``.
    * ``n_turns`` and ``attachment_tokens``, their sum.

    Rows go by ``turn``, nulls first; equal turns by role, then content, and
    repeated rows are turns of their own. Null or empty content gives an empty
    turn, a null role an empty one. Rows without ``conv_id`` form one
    conversation. Other columns are ignored. The result is one string, so a
    conversation must fit one (2 GB).
    """
    visitor = visitor or PartVisitor()
    parts = F.transform(F.filter(F.coalesce("parts", F.array()), lambda p: p.isNotNull()), visitor.visit)
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("flat")).select(
        "conv_id", "turn", "role", "flat", F.array_join(F.col("flat.text"), "").alias("content"))
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SAYS))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", F.col("flat.ref"))
    before = F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = F.col("before") + F.length("head")
    loss = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), (start + F.length("content")).alias("end")))
    placed = (said.withColumn("head", head).withColumn("piece", F.concat("head", "content", F.lit(END)))
              .withColumns({"place": F.row_number().over(order), "before": before})
              .select("conv_id", F.struct("place", "piece", loss.alias("loss"), F.filter(
                  "flat", lambda p: p["kind"].isNotNull()).alias("attached")).alias("turn")))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    attachments = F.transform(F.flatten("turns.attached"), lambda p: F.struct(p["kind"], p["ref"], p["tokens"]))
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss"), attachments.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Role and content of each turn, read back from a formatted conversation."""
    turns = (turn.removesuffix(END).split(SAYS, 1) for turn in formatted.split(START)[1:])
    return [(restored(role), restored(content)) for role, content in turns]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests.

    ``turns_sha256`` covers role and text of every turn, each closed by a line
    feed; ``loss_sha256`` and ``loss_chars`` the words under the loss mask.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch["formatted"], batch["loss"], strict=True):
                turns, learnt = hashlib.sha256(), hashlib.sha256()
                found, n_loss = turns_of(text), 0
                for role, content in found:
                    turns.update(f"{role}\n{content}\n".encode())
                for span in loss:
                    words = restored(text[span["start"] : span["end"]])
                    learnt.update(words.encode())
                    n_loss += len(words)
                rows.append((len(found), turns.hexdigest(), n_loss, learnt.hexdigest(), len(text)))
            out = pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            out.insert(0, "conv_id", batch["conv_id"].array)
            yield out

    bound_batches(conversations.sparkSession)
    # Ids travel as text: pandas has no whole numbers beside nulls.
    kind = conversations.schema["conv_id"].dataType
    return (conversations.select(F.col("conv_id").cast("string"), "formatted", "loss").mapInPandas(
        digest, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
        .withColumn("conv_id", F.col("conv_id").cast(kind)))
