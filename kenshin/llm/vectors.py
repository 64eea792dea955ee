"""Tables of numeric vectors as whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest component after scaling.  Larger ones count as this, so that sums over a vector stay within 64 bits.
LARGEST = 1 << 26


def whole_vectors(df: DataFrame, scale: int, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``v``: every component x becomes ``floor(scale * x)``.

    Vectors that are null or hold a null or a non-finite component are left out,
    and so are those of another length than most (of equally frequent lengths
    the shortest counts).  Other columns are not read.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = df.filter(v.isNotNull() & finite)
    common = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return usable.filter(F.size(vector) == (common["size"] if common else 0)).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole.alias("v"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
