"""Team names that are probably the same team written differently.

``name_variants`` groups exact names by their normal form (case, spacing and
Unicode form folded away).  ``near_name_variants`` finds normal forms one
edit apart without comparing all pairs: each form is indexed by itself and by
every single-character deletion, tagged with the deleted position.  Two forms
are one substitution apart exactly when they share a deletion at the same
position, and one insertion apart exactly when one form equals a deletion of
the other.  Every candidate the joins produce is therefore a real pair, and
the work is bounded by the length of the names and the size of the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.names import normal_form


def names_of(df: DataFrame, *columns: str) -> DataFrame:
    """The values of several name columns as one ``name`` column, in one pass."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("name"))


def distinct_names(*parts: DataFrame) -> DataFrame:
    """Distinct non-null ``name`` values over DataFrames with a ``name`` column."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("name").isNotNull()).distinct()


def name_variants(names: DataFrame) -> DataFrame:
    """Names whose normal form is shared by at least two distinct names."""
    normed = names.select("name", normal_form(F.col("name")).alias("normal")).checkpoint(eager=True)
    shared = normed.groupBy("normal").agg(F.count(F.lit(1)).cast("int").alias("n_names")) \
        .where(F.col("n_names") >= 2)
    return normed.join(shared, "normal", "inner").select("name", "normal", "n_names")


def _deletions(forms: DataFrame) -> DataFrame:
    """Every form with each single code point removed, and the removed position."""
    pos = F.explode(F.sequence(F.lit(1), F.length("form"))).alias("pos")
    return forms.where(F.length("form") > 0).select("form", pos).select(
        "form", "pos",
        F.concat(F.expr("substring(form, 1, pos - 1)"), F.expr("substring(form, pos + 1)"))
        .alias("deleted"),
    )


def near_name_variants(names: DataFrame) -> DataFrame:
    """Unordered pairs of distinct normal forms at edit distance exactly one."""
    forms = names.select(normal_form(F.col("name")).alias("form")).distinct().checkpoint(eager=True)
    dels = _deletions(forms)
    a, b = dels.alias("a"), dels.alias("b")
    substituted = a.join(
        b, (F.col("a.deleted") == F.col("b.deleted")) & (F.col("a.pos") == F.col("b.pos"))
        & (F.col("a.form") < F.col("b.form")), "inner",
    ).select(F.col("a.form").alias("name_a"), F.col("b.form").alias("name_b"))
    inserted = dels.join(forms.select(F.col("form").alias("shorter")),
                         F.col("deleted") == F.col("shorter"), "inner").select(
        F.least("form", "shorter").alias("name_a"), F.greatest("form", "shorter").alias("name_b")
    )
    return substituted.unionByName(inserted).distinct()
