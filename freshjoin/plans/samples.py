"""Sample chain tables for spot checks and smaller development datasets."""

import math
from fractions import Fraction

from pyspark.sql.functions import col

from freshjoin.models import Frames, Model
from freshjoin.operators.joins import join_parents
from freshjoin.operators.sampling import sample_exactly
from freshjoin.sources.parquet import ParquetFolder


def sample_each_table(frames: Frames, count: int, seed: int) -> Frames:
    """Sample `count` rows from each table independently. Referential integrity is not preserved."""
    return {name: sample_exactly(df, count, seed, name) for name, df in frames.items()}


def sample_whole_subtrees(
    model: Model, frames: Frames, fraction: Fraction, seed: int, target: ParquetFolder
) -> Frames:
    """Sample a `fraction` of the root rows (rounded up), write them and all their descendants to
    `target`, and return the written tables.

    Referential integrity is preserved, and a `root_id` column is added to every table. Each table
    must have at most one foreign key.
    """
    root, *descendants = model.tables
    count = math.ceil(fraction * frames[root.name].count())
    roots = sample_exactly(frames[root.name], count, seed).withColumn(
        "root_id", col("id")
    )
    samples = {root.name: target.create(model.full_name(root.name), roots)}
    for table in descendants:
        key = table.parent_key
        parents = samples[key.parent].select(col("id").alias(key.column), "root_id")
        children = join_parents(frames[table.name], {key.column: parents})
        children = children.select(*table.schema.names, "root_id")
        samples[table.name] = target.create(model.full_name(table.name), children)
    return samples
