"""Chat templates over typed content parts.

A message is a list of parts: text, image, audio or document. ``render`` visits
the parts in order. Text goes into the formatted string; every other part
becomes a placeholder in its place, and an attachment record keeps its
reference and the number of tokens that the placeholder expands to.

The template marks turns with control strings. The same strings inside a text
are escaped, also where they run over neighbouring text parts, so a text can
never open or close a turn, and ``read_back`` restores it exactly. The spans under the loss mask are those of the
assistant's texts.

A part of another type, or of none, counts as text if it has one. If it has only
a reference, it becomes a placeholder ``other`` of no tokens.

Null texts and messages without parts count as empty. Turns are ordered by
their number, equal numbers by role and content. Each turn is formatted on its
own row, so a conversation of any length needs no large string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Tokens that a placeholder stands for, by kind of part and its size.
TOKENS = {"image": lambda p: F.ceil(p["width"] / 14) * F.ceil(p["height"] / 14),
          "audio": lambda p: F.ceil(p["seconds"] * 25), "document": lambda p: p["pages"] * 600}
PART = ("struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
#: Begins each control string of the template; doubled up with ESCAPED inside texts.
MARK, ESCAPED = "⟦", "⟦⟧"
CLOSE = MARK + "end]"
#: Control strings of common chat templates, which a text must not contain either.
FOREIGN = ["</s>", "<s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]


def escape(text: Column) -> Column:
    """The text without any control string; ``unescape`` gives it back."""
    out = F.replace(text, F.lit(MARK), F.lit(ESCAPED))
    for control in FOREIGN:
        out = F.replace(out, F.lit(control), F.lit(control[0] + MARK + "." + control[1:]))
    return out


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(MARK + "."), F.lit("")), F.lit(ESCAPED), F.lit(MARK))


def text_part(text: Column) -> Column:
    """A single text part, as used for plain messages."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")).cast(
        "struct<type:string,text:string>")).cast("array<struct<type:string,text:string>>")


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, parts`` rows formatted as ``formatted``, with spans.

    ``loss_start`` and ``loss_length`` give the span of the text under the loss
    mask in code points; turns of other roles have a length of 0.
    ``attachments`` lists kind, reference and tokens of the other parts.
    """
    typed = "ref" in messages.schema["parts"].dataType.elementType.names
    parts = F.coalesce("parts", F.array().cast(messages.schema["parts"].dataType))

    def kind(p: Column) -> Column:
        known = F.when(p["type"].isin(*TOKENS), p["type"])
        return known.when((p["type"] != "text") & p["text"].isNull() & p["ref"].isNotNull(), "other").otherwise("text") if typed else F.lit("text")

    def add(done: Column, p: Column) -> Column:
        """Texts gather in ``open`` until another part follows them, so that they are escaped as one."""
        text = F.struct(done["closed"].alias("closed"), F.concat(done["open"], F.coalesce(p["text"], F.lit(""))).alias("open"))
        other = F.struct(F.concat(done["closed"], escape(done["open"]), F.lit(MARK), kind(p), F.lit("]")).alias("closed"), F.lit("").alias("open"))
        return F.when(kind(p) == "text", text).otherwise(other)

    def tokens(p: Column) -> Column:
        out = F.lit(0)
        for kind, count in TOKENS.items():
            out = F.when(p["type"] == kind, count(p)).otherwise(out)
        return F.coalesce(out.cast("long"), F.lit(0))

    attachments = F.transform(F.filter(parts, lambda p: kind(p) != "text"), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), tokens(p).alias("tokens"))) if typed else F.array()
    opening = F.concat(F.lit(MARK + "turn "), escape(F.coalesce("role", F.lit(""))), F.lit("]"))
    none = F.struct(F.lit("").alias("closed"), F.lit("").alias("open"))
    body = F.aggregate(parts, none, add, lambda done: F.concat(done["closed"], escape(done["open"])))
    return (messages.withColumn("_opening", opening).withColumn("_body", body)
            .select("conv_id", "turn", F.concat("_opening", "_body", F.lit(CLOSE)).alias("formatted"),
                    F.length("_opening").alias("loss_start"),
                    F.when(F.col("role") == "assistant", F.length("_body")).otherwise(0).alias("loss_length"),
                    attachments.alias("attachments")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Role, text and text under the loss mask, from the formatted turns alone."""
    opening = F.length(F.lit(MARK + "turn "))
    role = F.substring("formatted", opening + 1, F.col("loss_start") - opening - 1)
    body = F.substring("formatted", F.col("loss_start") + 1, F.length("formatted") - F.col("loss_start") - len(CLOSE))
    return formatted.select(
        "conv_id", "turn", unescape(role).alias("role"), unescape(body).alias("text"), F.length("formatted").alias("n_chars"),
        unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))).alias("loss_text"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and summarise each."""
    parts = text_part(F.coalesce("text", F.lit("")))
    turns = read_back(render(conversations.select("conv_id", "turn", "role", parts.alias("parts"))))
    order = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "loss_text")))
    df = turns.groupBy("conv_id").agg(order.alias("t"), F.sum("n_chars").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.col("t")["loss_text"], "")
    return df.select("conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(F.encode(told, "UTF-8"), 256).alias("turns_sha256"),
                     F.length(loss).cast("long").alias("loss_chars"), F.sha2(F.encode(loss, "UTF-8"), 256).alias("loss_sha256"),
                     "formatted_chars")
