"""Sharding along a Hilbert curve, so that readers can skip files by several columns at once.

Each dimension (a column) is quantised into ``2**bits`` steps that hold about as many rows
each. The steps are the coordinates of a cell, and the Hilbert curve visits all cells so that
neighbours on the curve are neighbours in every dimension. Rows are ordered along the curve
and the order is cut into shards of equal row counts. A shard, and each file of it, thus spans
a small range of every dimension, which the files' statistics tell to readers.

All steps are SQL functions. Only the table of cells is ever broadcast; it has at most
``2**(bits * dimensions)`` rows. A cell with very many rows is split into pieces by a hash, so
that no task holds more than a few times ``RUN_ROWS`` rows of an order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from renewlens.llm.texts import shared_folder, stored

BITS = 4
RUN_ROWS = 1 << 13
"""Rows of the curve that are put in order together, about."""

_CELL, _RUN, _PIECE, _TIE = "_cell", "_run", "_piece", "_tie"


def hilbert_index(cell: Column, dims: int, bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell, whose coordinates' bits are interleaved in ``cell``.

    Reads one bit of every coordinate at a time, from the highest on. The state holds the
    corner where the curve enters the current part of the space and the axis it runs along.
    """
    full = (1 << dims) - 1

    def gray(x: Column) -> Column:
        return x.bitwiseXOR(F.shiftrightunsigned(x, 1))

    def rotate(x: Column, by: Column, left: bool) -> Column:
        up, down = (by, F.lit(dims) - by) if left else (F.lit(dims) - by, by)
        return F.call_function("shiftleft", x, up).bitwiseOR(F.call_function("shiftright", x, down)).bitwiseAND(F.lit(full))

    def step(state: Column, level: Column) -> Column:
        turn = (state["axis"] + 1) % dims
        corner = F.call_function("shiftright", cell.cast("int"), level * dims).bitwiseAND(F.lit(full))
        seen = rotate(corner.bitwiseXOR(state["entry"]), turn, left=False)
        part = reduce(Column.bitwiseXOR, (F.shiftrightunsigned(seen, i) for i in range(1, dims)), seen)
        low = F.greatest(F.lit(0), part - 1)
        entry = F.when(part == 0, F.lit(0)).otherwise(gray((low - low % 2).cast("int")))
        odd = F.when(part % 2 == 1, part).otherwise(low)
        ones = F.when(part == 0, F.lit(0)).otherwise(F.bit_count(odd.bitwiseXOR(odd + 1)) - 1)
        return F.struct(
            state["entry"].bitwiseXOR(rotate(entry, turn, left=True)).cast("int").alias("entry"),
            ((state["axis"] + ones + 1) % dims).cast("int").alias("axis"),
            (state["index"] * (1 << dims) + part).cast("long").alias("index"),
        )

    start = F.struct(F.lit(0).alias("entry"), F.lit(0).alias("axis"), F.lit(0).cast("long").alias("index"))
    levels = F.array(*(F.lit(i) for i in range(bits - 1, -1, -1)))
    return F.aggregate(levels, start, step, lambda state: state["index"])


def _numbers(df: DataFrame, dimensions: dict[str, Column]) -> dict[str, Column]:
    """Every dimension as a number of the same order.

    Texts compare by the first six bytes in which the column's values can differ: those after
    the part that its smallest and largest value, and so all values, begin with.
    """
    kinds = df.select(*(c.alias(n) for n, c in dimensions.items())).schema
    texts = [n for n in dimensions if isinstance(kinds[n].dataType, StringType)]
    ends = df.agg(*(f(dimensions[n]).alias(f"{f.__name__}_{n}") for n in texts for f in (F.min, F.max))).first() if texts else None
    numbers = {}
    for name, column in dimensions.items():
        if name in texts:
            low, high = ((ends[f"{f}_{name}"] or "").encode() for f in ("min", "max"))
            same = next((i for i, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
            head = F.rpad(F.hex(F.substring(column.cast("binary"), same + 1, 6)), 12, "0")
            numbers[name] = F.conv(head, 16, 10).cast("double")
        elif isinstance(kinds[name].dataType, NumericType):
            numbers[name] = column.cast("double")
        else:
            numbers[name] = column.cast("timestamp").cast("double")
    return numbers


def _cells(df: DataFrame, dimensions: dict[str, Column], bits: int) -> Column:
    """The interleaved coordinates of a row's cell; a missing value has coordinate 0."""
    numbers = _numbers(df, dimensions)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = df.agg(*(F.percentile_approx(c, shares, 10_000).alias(n) for n, c in numbers.items())).first()
    spread = F.array(*(F.lit(sum((x >> b & 1) << (b * len(numbers)) for b in range(bits))) for x in range(1 << bits)))
    cell = F.lit(0)
    for axis, (name, column) in enumerate(numbers.items()):
        cuts = sorted(set(found[name] or []))
        step = F.coalesce(reduce(Column.__add__, ((column > c).cast("int") for c in cuts), F.lit(0)), F.lit(0))
        if len(cuts) < len(shares):  # frequent values leave steps out; spread the others
            step = F.floor(step * ((1 << bits) - 1) / max(len(cuts), 1)).cast("int")
        cell = cell.bitwiseOR(F.shiftleft(spread[step], axis))
    return cell


def assign_shards(df: DataFrame, dimensions: dict[str, Column], shards: int, bits: int = BITS, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0 in each shard) along the Hilbert curve of ``dimensions``.

    Shards' row counts differ by at most one. ``dimensions`` names columns or expressions of
    numbers, texts, dates or times; a missing value comes first. Rows of a cell are ordered by a
    hash of ``key``, then by ``key``; the order of rows that are equal in it isn't defined, nor
    does it matter for the counts. All columns pass, but for input columns named ``shard`` or
    ``slot``. With fewer rows than shards, some shards stay empty; an empty table stays empty.
    """
    if bits * len(dimensions) > 16:
        raise ValueError("bits times dimensions must be 16 at most, so that the table of cells stays small")
    passed = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = df.withColumns({_CELL: _cells(df, dimensions, bits), _TIE: F.xxhash64(F.col(key).cast("string"))})
    cells = rows.groupBy(_CELL).count().withColumn("index", hilbert_index(F.col(_CELL), len(dimensions), bits))
    folder = shared_folder(df.sparkSession)
    cells = stored(cells, f"{folder}/cells")
    before = F.coalesce(F.sum("count").over(Window.orderBy("index").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = cells.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    # Small cells that follow each other share a run; a large one is split into pieces.
    pieces = F.ceil(F.col("count") / RUN_ROWS)
    own = F.when(pieces > 1, -1 - F.col("index")).otherwise(F.floor(before / RUN_ROWS))
    cells = cells.select(_CELL, "index", own.alias(_RUN), pieces.alias("pieces"), before.alias("before"))

    placed = rows.join(F.broadcast(cells.select(_CELL, "index", _RUN, "pieces").withColumnRenamed("index", "_index")), _CELL)
    placed = placed.withColumn(_PIECE, F.pmod(F.col(_TIE), F.col("pieces"))).drop("pieces", _CELL)
    sizes = rows.select(_CELL, _TIE).join(F.broadcast(cells), _CELL)
    sizes = sizes.groupBy(_RUN, F.pmod(F.col(_TIE), F.col("pieces")).alias(_PIECE)).agg(F.count("*").alias("rows"), F.min("before").alias("before"))
    earlier = F.sum("rows").over(Window.partitionBy(_RUN).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(_RUN, _PIECE, (F.col("before") + F.coalesce(earlier, F.lit(0))).alias("_before"))

    order = Window.partitionBy(_RUN, _PIECE).orderBy("_index", _TIE, key)
    ranked = placed.withColumn("_rank", F.row_number().over(order)).join(sizes, [_RUN, _PIECE])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_rank") - 1)
    ranked = ranked.withColumn("_shard", F.expr(f"_rank * {shards} div {max(total, 1)}"))
    slot = F.expr(f"_rank - (_shard * {total} + {shards - 1}) div {shards}")
    return ranked.select(*passed, F.col("_shard").cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(df: DataFrame, folder: str, dimensions: dict[str, Column], shards: int, bits: int = BITS) -> None:
    """Write all rows to a new folder, with a subfolder ``shard=...`` for each shard.

    Rows lie in order of ``slot`` within a file. Takes the arguments of ``assign_shards``.
    """
    assigned = assign_shards(df, dimensions, shards, bits)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a folder of shards, with their ``shard`` and ``slot``."""
    return spark.read.parquet(folder)
