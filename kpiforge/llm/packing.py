"""Send large numbers of small values through Spark's shuffle as packed arrays.

A corpus has far more word windows than documents. Sent one by one, each would cost a row of its own; here one row
carries all values that a slice of texts has for one bucket, as binary columns that NumPy reads without copying.
Spark still partitions, shuffles, sorts and retries the rows.
"""

from __future__ import annotations

import gc

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.words import mix
from kpiforge.session import materialize

#: Text that one bucket stands for on average. All uses of one value meet in one bucket, so a value that a large share of
#: the texts has needs care of its own.
BUCKET_TEXT_BYTES = 16_000_000

PACKED = ("bucket long, owners binary, sizes binary, runs binary, high binary, low binary, lowest binary, "
          "place binary, place_high binary")
_COLUMNS = {"high": np.uint32, "low": np.uint16, "lowest": np.uint16, "place": np.uint16, "place_high": np.uint16}
_ARROW = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in ("owners", "sizes", "runs", *_COLUMNS))])


def bucket_bits(docs: DataFrame, column: str = "text") -> int:
    """How many leading hash bits name a bucket: the buckets grow with the text."""
    total = docs.select(F.sum(F.octet_length(column))).first()[0] or 0
    return max(3, int(np.ceil(np.log2(max(1, total / BUCKET_TEXT_BYTES)))))


def pack(buckets: np.ndarray, owner: np.ndarray, ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray | None = None,
         places: np.ndarray | None = None, bits: int = 0, width: int = 48) -> pa.RecordBatch:
    """One row per bucket. ``owner`` (ascending) indexes ``ids`` and ``sizes``; of each hash the ``width`` (32, 48 or
    64) bits after the first ``bits`` are kept."""
    narrow = buckets.astype(np.uint16) if len(buckets) and buckets.max() < 65536 and buckets.min() >= 0 else buckets
    order = np.argsort(narrow, kind="stable")
    buckets, owner = buckets[order], owner[order]
    columns = {}
    if hashes is not None:
        rest = hashes[order] << np.uint64(bits)
        columns["high"] = (rest >> np.uint64(32)).astype(np.uint32)
        if width > 32:
            columns["low"] = (rest >> np.uint64(16)).astype(np.uint16)
        if width > 48:
            columns["lowest"] = rest.astype(np.uint16)
    if places is not None:
        columns["place"], columns["place_high"] = places[order].astype(np.uint16), (places[order] >> 16).astype(np.uint16)
    fresh = np.ones(len(buckets), bool)
    fresh[1:] = buckets[1:] != buckets[:-1]
    cuts = np.append(np.flatnonzero(fresh), len(buckets))
    fresh[1:] |= owner[1:] != owner[:-1]
    heads = np.flatnonzero(fresh)
    runs = np.diff(np.append(heads, len(buckets))).astype(np.uint32)
    head_ids, head_sizes = ids[owner[heads]].astype(np.int64), sizes[owner[heads]].astype(np.uint32)
    head_cuts = np.searchsorted(heads, cuts)

    def cut(values: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())

    made = {"bucket": pa.array(buckets[cuts[:-1]], pa.int64()), "owners": cut(head_ids, head_cuts),
            "sizes": cut(head_sizes, head_cuts), "runs": cut(runs, head_cuts)}
    made |= {c: cut(v, cuts) for c, v in columns.items()}
    return pa.RecordBatch.from_arrays(
        [made.get(f.name, pa.nulls(len(cuts) - 1, f.type)) for f in _ARROW], schema=_ARROW)


def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """All values of a packed column, in row order."""
    return np.frombuffer(b"".join(x for x in table.column(column).to_pylist() if x), kind)


def spread(values: np.ndarray, steps: bool = False) -> bytes:
    """The first bytes of all values, then the second bytes, and so on, so that the shuffle's compression finds equal ones
    side by side; with ``steps``, of each value's difference from the one before."""
    if steps:
        values = np.diff(values, prepend=values.dtype.type(0))
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def spread_columns(batch: pa.RecordBatch, kinds: dict[str, tuple[type, bool]]) -> pa.RecordBatch:
    """Spread the packed columns that ``kinds`` names, with their types and whether they are sent as steps."""
    for name, (kind, steps) in kinds.items():
        values = [x and spread(np.frombuffer(x, kind), steps) for x in batch.column(name).to_pylist()]
        batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.binary()))
    return batch


def gather_columns(table: pa.Table, kinds: dict[str, tuple[type, bool]]) -> pa.Table:
    """Undo ``spread_columns``."""
    def gather(values: bytes, kind: type, steps: bool) -> bytes:
        found = np.frombuffer(values, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
        return (np.cumsum(found, dtype=kind) if steps else found).tobytes()

    for name, (kind, steps) in kinds.items():
        values = [x and gather(x, kind, steps) for x in table.column(name).to_pylist()]
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(values, pa.binary()))
    return table


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner id, owner size, hash (48 bits, or 64 where they were sent) and place of every value of one bucket."""
    runs = joined(table, "runs", np.uint32)
    values = {c: joined(table, c, kind) for c, kind in _COLUMNS.items()}
    rest = (values["high"].astype(np.uint64) << np.uint64(16))
    if len(values["low"]):
        rest |= values["low"]
    if len(values["lowest"]):
        rest = (rest << np.uint64(16)) | values["lowest"]
    places = values["place"].astype(np.int64)
    if len(places):
        places |= values["place_high"].astype(np.int64) << 16
    return joined(table, "owners", np.int64).repeat(runs), joined(table, "sizes", np.uint32).repeat(runs), rest, places


def homes(ids: np.ndarray, bits: int) -> np.ndarray:
    """The bucket in which everything found about a document meets again."""
    return (mix(ids.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def pack_places(owners: np.ndarray, places: np.ndarray, bits: int) -> pa.Table:
    """Send places back to their documents' homes."""
    order = np.lexsort((places, owners))
    ids, owner = np.unique(owners[order], return_inverse=True)
    if not len(ids):
        return _ARROW.empty_table()
    return pa.Table.from_batches([pack(homes(ids, bits)[owner], owner, ids, np.zeros(len(ids)), places=places[order])])


def gather_places(packed: DataFrame) -> DataFrame:
    """(doc_id, places) from packed places: one row per document, its distinct places ascending as 32-bit numbers."""
    def run(table: pa.Table) -> pa.Table:
        owners, _, _, places = unpack(table)
        order = np.lexsort((places, owners))
        owners, places = owners[order], places[order]
        fresh = np.append(True, (owners[1:] != owners[:-1]) | (places[1:] != places[:-1]))[:len(owners)]
        owners, places = owners[fresh], places[fresh].astype(np.uint32)
        ids, cuts = np.unique(owners, return_index=True)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "places": pa.array(
            [places[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(owners)])], pa.binary())})

    return packed.groupBy("bucket").applyInArrow(run, "doc_id long, places binary")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder, continue from the copy, and let go of the shuffle files behind it."""
    copy = materialize(df, name)
    gc.collect()
    df.sparkSession._jvm.System.gc()  # Spark removes a finished shuffle's files once the driver's garbage is collected
    return copy
