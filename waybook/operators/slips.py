"""Detect spellings that differ by a single typo, in time linear in their length.

A spelling's hash is the XOR of the hashes of its (position, character) pairs. Prefix XORs give the
hash of each typo variant in constant time without materializing it, and an equi-join finds the
variants that occur in the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybook.operators.frames import repartition_for_parallelism
from waybook.sources.scratch import checkpoint


def find_typo_pairs(spellings: DataFrame) -> DataFrame:
    """Return each possible typo (`slip`), its candidate correction (`meant`) and the typo `kind`.

    `spellings` must have a single column of distinct strings. `kind` says whether a character was
    "dropped", "doubled", "swapped" with the next, or (letters only) "replaced" by another.
    """
    hash_sql = "aggregate(transform(split(text, ''), (c, i) -> xxhash64(i, c)), 0L, (a, b) -> a ^ b)"
    hashed = checkpoint(
        repartition_for_parallelism(spellings.toDF("text").dropna()).withColumn(
            "id", F.expr(hash_sql)
        )
    )
    characters = hashed.select(
        "id", F.posexplode(F.split("text", "")).alias("at", "own")
    )
    position_window = Window.partitionBy("id").orderBy("at")

    def hash_char(char_col: str, shift: int = 0) -> Column:
        return F.xxhash64(F.col("at") + shift, char_col)

    def hash_prefix(shift: int) -> Column:
        return _xor(
            F.bit_xor(hash_char("own", shift)).over(position_window),
            hash_char("own", shift),
        )

    def hash_suffix(shift: int) -> Column:
        return _xor(
            F.bit_xor(hash_char("own", shift)).over(Window.partitionBy("id")),
            hash_prefix(shift),
        )

    hash_without_char = _xor(F.col("id"), hash_char("own"))
    typo_exprs = {
        "dropped": _xor(hash_prefix(0), hash_suffix(-1), hash_char("own", -1)),
        "doubled": _xor(hash_prefix(0), hash_char("own"), hash_suffix(1)),
        "swapped": _xor(
            hash_without_char,
            hash_char("next", 1),
            hash_char("next"),
            hash_char("own", 1),
        ),
        # Spellings that differ in one letter have the same hash once a wildcard replaces it.
        "replaced": F.when(
            F.col("own").rlike(r"\p{L}"), _xor(hash_without_char, F.xxhash64("at"))
        ),
    }
    typo_hashes = checkpoint(
        characters.withColumn("next", F.lead("own").over(position_window))
        .select("id", *(expr.alias(kind) for kind, expr in typo_exprs.items()))
        .unpivot("id", list(typo_exprs), "kind", "hash")
        .dropna()
    )
    wildcard_hashes = typo_hashes.filter("kind = 'replaced'").select("id", "hash")
    observed_hashes = wildcard_hashes.union(hashed.select("id", "id")).toDF(
        "slip_id", "hash"
    )
    pairs = typo_hashes.join(observed_hashes.hint("merge"), "hash").filter(
        "id <> slip_id"
    )
    return (
        pairs.select("id", "slip_id", "kind")
        .distinct()
        .join(hashed.toDF("meant", "id"), "id")
        .join(hashed.toDF("slip", "slip_id"), "slip_id")
        .select("slip", "meant", "kind")
    )


def _xor(first: Column, *others: Column) -> Column:
    return _xor(first.bitwiseXOR(others[0]), *others[1:]) if others else first
