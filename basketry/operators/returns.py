"""Netting returns against earlier purchases, newest purchase first.

A purchase is a line with ``is_valid_purchase``.  A return is any line with a
known customer and a negative quantity, whether or not its invoice carries
the cancellation prefix.  Returns and purchases match on customer, product
and the line's implied unit price.  Taken in time order (ties in source
order, undated lines last), each return removes units from the newest
earlier purchases still holding units; units beyond those are dropped.

Set-based form: order a key's lines newest first and let ``d`` be the signed
quantity of purchases and returns.  With ``R`` the running sum of ``d`` and
``M`` the running peak of ``R - d``, a purchase keeps ``max(0, R - M)`` units:
it loses the deepest drawdown that follows it, up to its own size.  Both
running values come from ``ordered_scan``, which spreads a hot key over many
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from basketry.functions import price_key
from basketry.operators.scan import ordered_scan
from basketry.schemas import PROVENANCE_COLUMNS
from basketry.session import materialize

MATCH_KEYS = ("customer_id", "stock_code", "_price_key")
#: Marks lines whose key has a return.
RETURNED = "_returned"
#: Into how many independent parts the open units of a key that crosses chunks are cut.
LEVEL_BANDS = 64
#: Unpaired purchases handed back to Spark at once.
_OPEN_ROWS = 8192


def takes_part(customer_id: str = "customer_id") -> "F.Column":
    """Lines that can change or keep an effective quantity: purchases and matchable returns."""
    purchase = F.coalesce(F.col("is_valid_purchase"), F.lit(False))
    is_return = F.col(customer_id).isNotNull() & (F.col("quantity") < 0) & F.col("line_total").isNotNull()
    return purchase | is_return


def mark_returned(lines: DataFrame) -> DataFrame:
    """Store the lines with a mark on purchases and returns whose key has any return.

    ``net_returns`` then nets any part of them, such as those before a date, without looking for returns again.
    """
    # Keys are compared by hash: one that equals another's by chance only has its lines scanned too.
    # Adding 0.0 gives -0.0 the hash of 0.0.
    keyed = lines.withColumn("_key", F.xxhash64("customer_id", "stock_code", price_key("line_total", "quantity") + F.lit(0.0)))
    part = takes_part()
    returned = keyed.filter(part & (F.col("quantity") < 0)).select("_key").distinct().withColumn(RETURNED, F.lit(True))
    # Stored after the join, so that all lines move once for every use.
    found = part & F.col(RETURNED).isNotNull()
    return materialize(keyed.join(returned, "_key", "left").select(*lines.columns, found.alias(RETURNED)), "lines")


def store_returned_apart(marked: DataFrame) -> DataFrame:
    """Marked lines, with those of returned keys stored once more, apart from all others.

    This pays if several parts are netted: each netting reads the lines of returned keys twice, to find
    the edges of their ranges and to spread them, and these are few.
    """
    columns = [c for c in marked.columns if c != RETURNED]
    returned = materialize(marked.filter(RETURNED).select(*columns), "returned-lines")
    others = marked.filter(~F.col(RETURNED)).select(*columns)
    # The marks are constants, so a filter by them leaves out one of the tables.
    return returned.withColumn(RETURNED, F.lit(True)).unionByName(others.withColumn(RETURNED, F.lit(False)))


def net_returns(
    lines: DataFrame,
    order_columns: Sequence[str] = PROVENANCE_COLUMNS,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add ``effective_quantity`` and ``effective_line_total`` to every line.

    ``order_columns`` break ties between lines with the same timestamp; by
    default the source position.  Lines that neither buy nor return, and
    returns whose line total is unknown, keep 0.

    Most keys have no return, so their purchases keep all units; only lines of the others are scanned.
    To net several parts of the same lines, mark them first (``mark_returned``).
    """
    marked = lines if RETURNED in lines.columns else mark_returned(lines)
    columns = [c for c in lines.columns if c != RETURNED]
    scanned = scan_returns(marked.filter(RETURNED).select(*columns), order_columns, num_chunks)
    bought = F.when(F.coalesce("is_valid_purchase", F.lit(False)), F.col("quantity")).otherwise(0).cast("bigint")
    others = marked.filter(~F.col(RETURNED)).select(*columns, bought.alias("effective_quantity"))
    eff_total = F.when(
        F.col("effective_quantity") > 0,
        F.col("line_total") * F.col("effective_quantity") / F.col("quantity"),
    ).otherwise(F.lit(0.0))
    return scanned.unionByName(others).withColumn("effective_line_total", eff_total)


def scan_returns(lines: DataFrame, order_columns: Sequence[str] = PROVENANCE_COLUMNS, num_chunks: int | None = None) -> DataFrame:
    """Add ``effective_quantity`` to purchases and returns by the running values of each key."""
    scan_input = lines.withColumns({"_price_key": price_key("line_total", "quantity"), "_d": F.col("quantity").cast("bigint")})
    order = [F.col("invoice_date").desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in order_columns]
    scanned = ordered_scan(scan_input, MATCH_KEYS, order, "_d", "_run", "_peak", num_chunks=num_chunks)
    kept = F.when(F.col("is_valid_purchase"), F.greatest(F.lit(0), F.col("_run") - F.col("_peak"))).otherwise(0).cast("bigint")
    return scanned.select(*lines.columns, kept.alias("effective_quantity"))


def _matcher(line_type: pa.DataType):
    """Pair the returns of sorted ``(units, line)`` rows, negative for returns, with the newest purchases still open.

    What finds no partner comes out with the other side null.
    """
    kind = pa.struct([("returned", line_type), ("purchased", line_type), ("units", pa.int64())])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        purchases: list[list] = []
        for batch in batches:
            pairs = []
            for units, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if units > 0:
                    purchases.append([units, line])
                while units < 0:
                    open_units, purchased = purchases[-1] if purchases else (-units, None)
                    taken = min(-units, open_units)
                    pairs.append({"returned": line, "purchased": purchased, "units": taken})
                    units += taken
                    if taken < open_units:
                        purchases[-1][0] -= taken
                    elif purchases:
                        purchases.pop()
            yield pa.RecordBatch.from_struct_array(pa.array(pairs, kind))
        for start in range(0, len(purchases), _OPEN_ROWS):
            rest = [{"returned": None, "purchased": line, "units": units} for units, line in purchases[start:start + _OPEN_ROWS]]
            yield pa.RecordBatch.from_struct_array(pa.array(rest, kind))

    return match


def _pair(lines: DataFrame) -> DataFrame:
    """Run the matcher over each partition of sorted ``units`` and ``line`` rows."""
    kind = lines.schema["line"].dataType
    return lines.select("units", "line").mapInArrow(
        _matcher(to_arrow_type(kind)), f"returned {kind.simpleString()}, purchased {kind.simpleString()}, units bigint"
    )


def _pair_levels(lines: DataFrame, order: Sequence[Column], num_chunks: int | None) -> DataFrame:
    """Pair lines of few but possibly large keys, whose purchased units are all returned.

    Open units pile up, and each return takes the topmost.  So units at different levels of the pile
    never meet: each key's levels are cut into ``LEVEL_BANDS`` bands holding about as many lines each,
    every line is cut at the bands' edges, and bands are paired independently.
    """
    piled = ordered_scan(lines, MATCH_KEYS, order, "units", "_open", num_chunks=num_chunks)
    before = F.col("_open") - F.col("units")
    piled = materialize(piled.withColumns({"_low": F.least("_open", before), "_high": F.greatest("_open", before)}), "open-units")
    cuts = piled.groupBy(*[F.col(k).alias(f"c{k}") for k in MATCH_KEYS]).agg(
        F.percentile_approx("_low", [i / LEVEL_BANDS for i in range(1, LEVEL_BANDS)]).alias("_cuts")
    )
    edges = F.array_distinct(F.concat(F.array(F.lit(0).cast("bigint")), "_cuts"))
    same = [F.col(k).eqNullSafe(F.col(f"c{k}")) for k in MATCH_KEYS]

    def part(low: Column, band: Column) -> Column:
        high = F.coalesce(F.get("_edges", band + 1), F.col("_high"))
        return F.struct(band.alias("_band"), (F.least("_high", high) - F.greatest("_low", low)).alias("_part"))

    # Only keys that cross a chunk's edge get here, so the broadcast has fewer rows than there are chunks.
    banded = piled.join(F.broadcast(cuts.withColumn("_edges", edges).drop("_cuts")), same).select(
        *lines.columns, F.inline(F.filter(F.transform("_edges", part), lambda p: p["_part"] > 0))
    ).withColumn("units", F.signum("units").cast("bigint") * F.col("_part"))
    spread = banded.repartition(*MATCH_KEYS, "_band").sortWithinPartitions(*MATCH_KEYS, "_band", *order)
    return _pair(spread).groupBy("returned", "purchased").agg(F.sum("units").alias("units"))


def match_returns(lines: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """Which purchase lines every return takes its units from, by the rule of ``net_returns``.

    One row per return and purchase with the ``units`` taken, their ``matched_value`` and the
    ``days_to_return``; units that match no purchase make one more row per return, its purchase columns null.

    Running sums, which split hot keys, first tell how many units each purchase
    loses and each return finds.  Lines without any drop out.  The others are paired within
    chunks of keys and time, which split hot keys too; what is left, units returned in a later chunk
    than they were bought in, is paired by level (``_pair_levels``).
    """
    details = ["customer_id", "stock_code", "invoice_id", *PROVENANCE_COLUMNS, "invoice_date", "line_total", "quantity"]
    keyed = lines.filter(takes_part()).select(*details, "is_valid_purchase", price_key("line_total", "quantity").alias("_price_key"))
    returned = keyed.filter("quantity < 0").select(*[F.col(k).alias(f"r{k}") for k in MATCH_KEYS]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"r{k}")) for k in MATCH_KEYS]
    netted = scan_returns(keyed.join(returned, same, "left_semi"), num_chunks=num_chunks)

    order = [F.col("invoice_date").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in PROVENANCE_COLUMNS]]
    lost = F.when(F.col("quantity") > 0, F.col("quantity") - F.col("effective_quantity"))
    scanned = ordered_scan(netted.withColumn("_d", -F.col("quantity")), MATCH_KEYS, order, "_d", "_run", "_peak", num_chunks)
    unmatched = F.when(F.col("quantity") < 0, F.greatest(F.lit(0), F.col("_run") - F.col("_peak"))).otherwise(0)
    line = F.struct(*details).alias("line")
    sorting = [*MATCH_KEYS, "invoice_date", *PROVENANCE_COLUMNS]
    found = materialize(scanned.select(
        *sorting, line, unmatched.cast("bigint").alias("unmatched"),
        F.coalesce(lost, F.col("quantity") + unmatched).cast("bigint").alias("units"),
    ).filter("units <> 0 or unmatched > 0"), "returned-units")

    by_time = [*[F.col(k).asc_nulls_first() for k in MATCH_KEYS], *order]
    moved = found.filter("units <> 0")
    chunks = moved.repartitionByRange(num_chunks, *by_time) if num_chunks else moved.repartitionByRange(*by_time)
    # Every key's units balance, so the matcher's pile is empty when a key ends and keys can't mix.
    paired = materialize(_pair(chunks.sortWithinPartitions(*by_time)), "paired-units")
    whole = F.col("returned").isNotNull() & F.col("purchased").isNotNull()
    line = F.coalesce("returned", "purchased")
    rest = paired.filter(~whole).select(
        line.alias("line"), F.when(F.col("returned").isNull(), F.col("units")).otherwise(-F.col("units")).alias("units")
    ).select("line.*", "line", "units").withColumn("_price_key", price_key("line_total", "quantity")).select(*sorting, "line", "units")
    alone = found.filter("unmatched > 0").select(
        F.col("line").alias("returned"), F.lit(None).cast(found.schema["line"].dataType).alias("purchased"), F.col("unmatched").alias("units")
    )
    sides = [F.col(f"{side}ed.{c}").alias(f"{side}_{c}") for side in ("return", "purchas") for c in ("invoice_id", *PROVENANCE_COLUMNS)]
    return paired.filter(whole).unionByName(_pair_levels(rest, order, num_chunks)).unionByName(alone).select(
        "returned.customer_id", "returned.stock_code", *sides, "units",
        (F.col("purchased.line_total") * F.col("units") / F.col("purchased.quantity")).alias("matched_value"),
        F.datediff("returned.invoice_date", "purchased.invoice_date").cast("bigint").alias("days_to_return"),
    ).withColumnsRenamed({f"purchas_{c}": f"purchase_{c}" for c in ("invoice_id", *PROVENANCE_COLUMNS)})
