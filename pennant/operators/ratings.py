"""Ratings of teams by whom they beat: a title against a strong team counts for more.

A team's rating is ``BASE`` plus ``SHARE`` of what the teams it beat hand over;
each team hands its rating on in equal parts, one for every final it lost.  The
ratings that satisfy this for all teams at once are approached from below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.lookup import TeamLookup, canonicalize_names
from pennant.operators.teams import distinct_records
from pennant.storage import stored

BASE, SHARE = 0.15, 0.85
TOLERANCE = 1e-3        # largest relative error of any rating
STEPS = 4               # steps from one stored table of ratings to the next


def _step(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """The next ratings, with ``before``, what each was."""
    own = F.when(F.col("winner") == F.col("loser"), F.col("rating"))
    return links.join(ratings.select(F.col("team").alias("loser"), "rating"), "loser") \
        .groupBy(F.col("winner").alias("team")).agg(
            (F.lit(BASE) + SHARE * F.sum(F.col("share") * F.col("rating"))).alias("rating"), F.max(own).alias("before"))


def team_ratings(records: DataFrame, aliases: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``team, wins, losses, rating`` of every team, each rating within ``tolerance`` of the exact one.

    Each record counts once, with both names renamed one hop.  Records without
    one of the names, or with the same one on both sides, are left out.

    Finals are first counted per pair of teams, so a step joins that table, not
    the records.  Teams are numbered, and the pairs stay where their loser's rating is
    worked out: a step moves only two numbers per pair, what a loser hands to a winner.
    The ratings start at ``BASE`` and rise with every step.  If no
    rating rose by more than a share ``t`` of ``BASE``, then no rating is short of
    the exact one by more than the share ``t``; that ends the rounds.
    """
    recs = distinct_records(records.select("record_id", "champion", "runner_up")).where(
        "champion is not null and runner_up is not null")
    pairs = recs.groupBy("champion", "runner_up").agg(F.count("*").alias("n"))
    pairs = canonicalize_names(pairs, aliases, lookup=TeamLookup.store(aliases, None)).where("champion <> runner_up")
    pairs = stored(pairs.groupBy(F.col("champion").alias("winner"), F.col("runner_up").alias("loser"))
                   .agg(F.sum("n").alias("n")), "pairings")
    sides = pairs.select(F.col("winner").alias("team"), F.col("n").alias("won"), F.lit(0).alias("lost")) \
        .unionAll(pairs.select("loser", F.lit(0), "n"))
    teams = stored(sides.groupBy("team").agg(F.sum("won").alias("wins"), F.sum("lost").alias("losses"))
                   .withColumn("id", F.monotonically_increasing_id()), "teams")
    number = lambda side, *more: teams.select(F.col("team").alias(side), F.col("id").alias(f"{side}_id"), *more)
    beaten = pairs.join(number("loser", "losses"), "loser").join(number("winner"), "winner") \
        .select(F.col("winner_id").alias("winner"), F.col("loser_id").alias("loser"), (F.col("n") / F.col("losses")).alias("share"))
    # each team is also tied to itself, with nothing handed over, so that a step gives all teams a rating
    links = beaten.unionAll(teams.select("id", "id", F.lit(0.0)))
    links = links.repartition(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), "loser").persist()
    ratings = teams.select(F.col("id").alias("team"), F.lit(BASE).alias("rating"))
    try:
        links.count()       # only once they are held does Spark know that they need no further shuffle
        while True:
            for _ in range(STEPS):
                ratings = _step(ratings, links)
            ratings = stored(ratings, "ratings")
            if (ratings.agg(F.max(F.col("rating") - F.col("before"))).first()[0] or 0) <= tolerance * BASE:
                return teams.join(ratings.select(F.col("team").alias("id"), "rating"), "id") \
                    .select("team", "wins", "losses", "rating")
    finally:
        links.unpersist()
