"""Tool calls of conversations linked with their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcanon.session import saved


#: Strings, numbers, and all that stands between them in JSON text. Strings are matched without going back: Java would
#: recurse for each of their characters otherwise, and run out of stack on a long one.
JSON_TOKENS = r'"(?:[^"\\]++|\\.)*+"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|[^"0-9-]+|.'
#: Numbers from this many digits before or zeros after the decimal point on are written with an exponent.
LONG_NUMBER, SMALL_NUMBER = 21, 6


def canonical_number(token: Column) -> Column:
    """A JSON number as text without any rounding; equal numbers give equal texts, such as 1, 1.0 and 10e-1."""
    whole, fraction = F.regexp_extract(token, "^-?([0-9]+)", 1), F.regexp_extract(token, r"\.([0-9]+)", 1)
    power = F.regexp_extract(token, "[eE]([+-]?[0-9]+)$", 1)
    exponent = F.when(power == "", F.lit(0)).otherwise(power.try_cast("int"))

    def written(x: Column) -> Column:
        digits = F.regexp_replace(x["digits"], "0+$", "")
        size, point = F.length(digits), F.length(x["digits"]) - x["places"] + x["exponent"]
        plain = (F.when(point >= size, F.rpad(digits, point, "0"))
                 .when(point > 0, F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, size)))
                 .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)))
        mantissa = F.when(size == 1, digits).otherwise(F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, F.lit(2), size)))
        text = F.when((point <= LONG_NUMBER) & (point > -SMALL_NUMBER), plain).otherwise(F.concat(mantissa, F.lit("e"), (point - 1).cast("string")))
        return (F.when(x["exponent"].isNull(), token).when(digits == "", F.lit("0"))
                .otherwise(F.concat(F.when(token.startswith("-"), F.lit("-")).otherwise(F.lit("")), text)))

    parts = F.struct(F.regexp_replace(F.concat(whole, fraction), "^0+", "").alias("digits"), F.length(fraction).alias("places"), exponent.alias("exponent"))
    return F.get(F.transform(F.array(parts), written), F.lit(0))


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys, no white space and canonical numbers of any length; null if malformed.

    Spark's parser rounds long numbers, so they pass it as strings: until they are out again, a letter at the start of
    every string tells numbers from others.
    """
    def tokens(json: Column) -> Column:
        return F.regexp_extract_all(json, F.lit(f"(?s){JSON_TOKENS}"), F.lit(0))

    marked = F.transform(tokens(text), lambda t: F.when(t.startswith('"'), F.concat(F.lit('"s'), F.substring(t, F.lit(2), F.length(t))))
                         .when(t.rlike("^-?[0-9]"), F.concat(F.lit('"n'), canonical_number(t), F.lit('"'))).otherwise(t))
    ordered = F.to_json(F.try_parse_json(F.array_join(marked, "")))
    restored = F.transform(tokens(ordered), lambda t: F.when(t.startswith('"s'), F.concat(F.lit('"'), F.substring(t, F.lit(3), F.length(t))))
                           .when(t.startswith('"n'), F.substring(t, F.lit(3), F.length(t) - 3)).otherwise(t))
    return F.when(F.try_parse_json(text).isNotNull(), F.array_join(restored, ""))


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``: how many calls have to come before each one.

    Every round joins each call with the one its chain has reached and so doubles the length that is known. Calls on a
    cycle, and those that wait for one, have a null depth.
    """
    known = calls.select("conv_id", F.col("call_id").alias("at"))
    chain = calls.select("conv_id", "call_id", F.col("after").alias("at")).join(known.distinct(), ["conv_id", "at"], "left_semi")
    ends = calls.select("conv_id", "call_id").distinct().join(chain.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
    chain = saved(ends.select("conv_id", "call_id", F.lit(None).cast("string").alias("at"), F.lit(0).cast("long").alias("depth")).union(
        chain.groupBy("conv_id", "call_id").agg(F.min("at").alias("at")).select("conv_id", "call_id", "at", F.lit(1).cast("long").alias("depth"))))
    longest = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(int(longest).bit_length()):
        if chain.where("at is not null").isEmpty():
            break
        ahead = chain.select("conv_id", F.col("call_id").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"))
        chain = saved(chain.join(ahead, ["conv_id", "at"], "left").select(
            "conv_id", "call_id", F.col("next").alias("at"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
    return chain.select("conv_id", "call_id", F.when(F.col("at").isNull(), F.col("depth")).alias("depth"))


def link_calls(calls: DataFrame, results: DataFrame, fields: DataFrame) -> DataFrame:
    """One row for each call with its result.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON), after (the call it needs, or null). ``results``: conv_id,
    turn, call_id, content. ``fields``: name, field, kind (string, number, boolean, object or array) and required.

    Adds ``depth`` (sorting by it puts each call after those it needs), ``result_turn`` and ``content`` of the first
    result (null if none), ``valid`` (the arguments are JSON, have the required fields and only values of the right kind)
    and ``json`` (keys sorted, no white space, equal numbers alike and never rounded; null if malformed). Unknown tools aren't valid. Repeated calls each keep a row.
    """
    first = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("result"))
    # Written first, so that Spark sees how few tools there are and doesn't send all calls of one to a single task.
    schema = saved(fields.groupBy("name").agg(F.collect_set(F.struct("field", "kind", "required")).alias("fields")))
    parsed = calls.withColumn("parsed", F.try_parse_json("arguments")).withColumn("json", canonical_json(F.col("arguments")))
    parsed = parsed.withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))

    def fits(field: Column) -> Column:
        """Whether a field has a value of its kind, or is missing and may be."""
        value = F.get(F.map_values(F.map_filter("given", lambda k, v: k == field["field"])), F.lit(0))
        found = F.schema_of_variant(value)
        kind = F.lit("number")
        for name in ("string", "boolean", "object", "array", "void"):
            kind = F.when(found.startswith(name.upper()), name).otherwise(kind)
        return F.when(value.isNull(), ~field["required"]).otherwise(kind == field["kind"])

    return (parsed.join(schema, "name", "left").join(first, ["conv_id", "call_id"], "left").join(call_depths(calls), ["conv_id", "call_id"], "left")
            .select("conv_id", "turn", "call_id", "name", "depth", F.col("result.turn").alias("result_turn"), "result.content",
                    F.coalesce(F.forall("fields", fits), F.lit(False)).alias("valid"), "json"))
