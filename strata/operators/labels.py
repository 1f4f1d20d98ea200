"""String labels to frequency-ordered indexes and back, with MLlib's indexers.

The fitted label list is written into the index column's metadata, so
restoring labels needs no second fit: it is read from there.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_label_index(df: DataFrame, label_col: str, index_col: str) -> StringIndexerModel:
    """Index 0 is the most frequent label; equal counts are ordered by label."""
    indexer = StringIndexer(
        inputCol=label_col,
        outputCol=index_col,
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )
    return indexer.fit(df)


def index_labels(df: DataFrame, label_col: str, index_col: str) -> DataFrame:
    """Add ``index_col`` (double, null for a null label) carrying the label list as metadata."""
    model = fit_label_index(df, label_col, index_col)
    indexed = model.transform(df)
    meta = indexed.schema[index_col].metadata
    # A null label has no index; 'keep' would give it the extra bucket L.
    value = F.when(F.col(label_col).isNotNull(), F.col(index_col))
    return indexed.withColumn(index_col, value.alias(index_col, metadata=meta))


def labels_of(df: DataFrame, index_col: str) -> list[str]:
    """The label list stored in ``index_col``'s metadata by the fitted indexer."""
    meta = df.schema[index_col].metadata.get("ml_attr", {})
    if "vals" not in meta:
        raise ValueError(f"column {index_col} carries no label list; index it with index_labels first")
    return list(meta["vals"])


def restore_labels(df: DataFrame, index_col: str, label_col: str, labels: list[str] | None = None) -> DataFrame:
    """Add ``label_col``: the label at each index, from the list kept in the column metadata.

    One pass: the label list (one entry per distinct label) is a literal array
    and each index is looked up in it; a null index gives a null label, and an
    index outside the list is an error, as with ``IndexToString``.
    """
    values = labels if labels is not None else labels_of(df, index_col)
    table = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
    idx = F.col(index_col)
    pos = idx.cast("int")
    looked_up = F.when(
        (pos >= 0) & (pos < len(values)) & (pos.cast("double") == idx),
        F.element_at(table, pos + 1),
    ).otherwise(F.raise_error(F.concat(F.lit("unseen label index: "), idx.cast("string"))))
    return df.withColumn(label_col, F.when(idx.isNotNull(), looked_up).cast("string"))
