"""Person ids linked through shared document numbers (connected components).

No pairs of ids are formed: every id of a document is linked to the document's smallest
id, so a document shared by many ids costs one edge each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.operators.components import connected_components
from lineweave.session import stored


def linked_groups(pessoa: DataFrame, id_col: str = "pessoa_id", doc_col: str = "pessoa_doc") -> DataFrame:
    """One row per distinct non-null id: pessoa_id, group_id (smallest id), group_size."""
    held = stored(pessoa.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(doc_col).alias("doc")).distinct(), "id-documents")
    least = held.where("doc is not null").groupBy(F.col("doc").alias("_doc")).agg(F.min("id").alias("b"))
    edges = held.join(least, F.col("doc") == F.col("_doc")).select(F.col("id").alias("a"), "b")
    labels = held.select("id").distinct().join(connected_components(edges), F.col("id") == F.col("node"), "left")
    labels = labels.select("id", F.coalesce("component", "id").alias("group_id"))
    sizes = labels.groupBy(F.col("group_id").alias("_group")).agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, F.col("group_id") == F.col("_group")).select(F.col("id").alias("pessoa_id"), "group_id", "group_size")
