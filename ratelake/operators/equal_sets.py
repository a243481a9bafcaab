"""Find keys with identical sets of rows, without collecting any set into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, struct

from ratelake.functions.hashing import row_hash
from ratelake.storage import stage


def group_identical_sets(
    df: DataFrame, keys: list[str], within: tuple[str, ...] = ()
) -> DataFrame:
    """Return ``set_size``, ``n_copies`` and ``canonical`` (the smallest key with the same set of rows) per key.

    Input rows must be distinct. Each set is fingerprinted by XORing its row hashes under three seeds. XOR supports
    map-side aggregation, and at 192 bits the chance of an accidental collision is negligible at any table size.
    Keys are compared only if they have the same values in the ``within`` columns.
    """
    value_cols = [name for name in df.columns if name not in keys]
    xor_hashes = [
        bit_xor(row_hash(value_cols, seed)).alias(f"lane_{seed}") for seed in range(3)
    ]
    sets = df.groupBy(keys).agg(
        count("*").alias("set_size"), struct(*xor_hashes).alias("fingerprint")
    )
    sets = stage(sets, "sets")
    signature_cols = [*within, "set_size", "fingerprint"]
    unique_sets = sets.groupBy(signature_cols).agg(
        count("*").alias("n_copies"), F.min(struct(*keys)).alias("canonical")
    )
    return sets.join(stage(unique_sets, "set-classes"), signature_cols).drop(
        "fingerprint"
    )
