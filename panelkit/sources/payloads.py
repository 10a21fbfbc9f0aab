"""Header-first JSON payloads: ``[["NAME", "X", "state"], ["Ohio", "1", "39"], ...]``.

Element 0 of each body names the fields; every later element is one record. The
body is decoded by ``from_json`` inside the JVM and exploded into records; the
fields of a record are then looked up by the position of their name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import decimal_number, zero_pad

BODY_TYPE = "array<array<string>>"


def payload_rows(payloads: DataFrame, keep: tuple[str, ...] = ("path", "dataset", "year")
                 ) -> DataFrame:
    """One row per record: keep columns, header (array), record_no (1-based), record.

    A body that is not exactly one such array, a cut-off one for instance, fails the job by
    its path. As a field of an object, text after the array is an error too.
    """
    field_of = F.from_json(F.concat(F.lit('{"a":'), "body", F.lit("}")), f"a {BODY_TYPE}")
    body = F.coalesce(field_of["a"], F.raise_error(
        F.concat(F.lit("payload cannot be read: "), F.coalesce("path", F.lit("(no path)")))))
    parsed = payloads.select(*keep, F.when(F.col("body").isNotNull(), body).alias("_a"))
    return (parsed
            .select(*keep, F.element_at("_a", 1).alias("header"),
                    F.posexplode(F.slice("_a", 2, F.greatest(F.size("_a") - 1, F.lit(0))))
                    .alias("_p", "record"))
            .withColumn("record_no", (F.col("_p") + 1).cast("int"))
            .drop("_p"))


def field(name: str) -> Column:
    """The text of field ``name`` of a record row; null when the header lacks it."""
    idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("record"), idx))


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record and field: path, dataset, year, record_no, field, value."""
    rows = payload_rows(payloads)
    return rows.select(
        "path", "dataset", "year", "record_no",
        F.posexplode_outer("record").alias("_i", "value"), "header",
    ).filter(F.col("_i").isNotNull()).select(
        "path", "dataset", "year", "record_no",
        F.try_element_at(F.col("header"), (F.col("_i") + 1).cast("int")).alias("field"),
        "value")


def typed_state_records(payloads: DataFrame, dataset: str, measures: dict[str, str],
                        state_field: str = "state", name_field: str = "NAME") -> DataFrame:
    """Typed rows of one dataset: year, state (zero-padded), name, and each measure.

    ``measures`` maps output column -> field name; a measure is a number when its
    text is a decimal literal, else null. No record is dropped.
    """
    rows = payload_rows(payloads.filter(F.col("dataset") == dataset), keep=("year",))
    cols = [F.col("year"), zero_pad(field(state_field)).alias("state"),
            field(name_field).alias("name")]
    cols += [decimal_number(field(src)).alias(out) for out, src in measures.items()]
    return rows.select(*cols)
