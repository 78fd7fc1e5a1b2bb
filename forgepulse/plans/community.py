"""Who stands behind repositories: stars gained, people who push, and accounts that star in lockstep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.expressions import is_bot, percent
from forgepulse.plans.reports import latest_repo_name
from forgepulse.session import shared_root

#: Actors with more stars than this are compared star by star, not by their pairs of repositories.
FEW_STARS = 200


def stars(events: DataFrame) -> DataFrame:
    """(repo_id, actor_id, starred_at): an actor stars a repository once, the first time."""
    used = events.where("event_type = 'WatchEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL")
    return used.groupBy("repo_id", "actor_id").agg(F.min("created_at").alias("starred_at"))


def repo_names(events: DataFrame) -> DataFrame:
    """(repo_id, repo_name) with every repository's latest name."""
    return events.where("repo_id IS NOT NULL").groupBy("repo_id").agg(latest_repo_name())


def repo_star_history(events: DataFrame) -> DataFrame:
    """Stars gained per repository and UTC day, and its total so far.

    The running total goes over days, not stars, so a popular repository stays small.
    """
    days = stars(events).groupBy("repo_id", F.to_date("starred_at").alias("day")).agg(F.count("*").alias("new_stars"))
    total = F.sum("new_stars").over(Window.partitionBy("repo_id").orderBy("day"))
    return days.withColumn("total_stars", total).join(repo_names(events), "repo_id").select("repo_id", "day", "repo_name", "new_stars", "total_stars")


def repo_bus_factor(events: DataFrame) -> DataFrame:
    """The least number of people who together made half of a repository's pushes; bots don't count.

    People with equally many pushes form one row before they are ranked, so
    even a repository with millions of them has few rows.
    """
    used = events.where("event_type = 'PushEvent' AND event_id IS NOT NULL AND repo_id IS NOT NULL AND actor_id IS NOT NULL")
    pushes = used.where(~is_bot()).select("repo_id", "actor_id", "event_id").distinct()
    people = pushes.groupBy("repo_id", "actor_id").agg(F.count("*").alias("each"))
    levels = people.groupBy("repo_id", "each").agg(F.count("*").alias("people"))
    repo = Window.partitionBy("repo_id")
    higher = repo.orderBy(F.col("each").desc()).rowsBetween(Window.unboundedPreceding, -1)
    made, zero = F.col("each") * F.col("people"), F.lit(0).cast("long")
    ranked = levels.withColumns(
        {
            "pushes": F.sum(made).over(repo),
            "pushers": F.sum("people").over(repo),
            "before": F.coalesce(F.sum(made).over(higher), zero),
            "people_before": F.coalesce(F.sum("people").over(higher), zero),
        }
    )
    # the level at which half is reached, and how many of its people that takes, rounded up
    reached = ranked.where("2 * before < pushes AND 2 * (before + each * people) >= pushes")
    factor = F.expr("people_before + (pushes - 2 * before + 2 * each - 1) div (2 * each)")
    return reached.withColumn("bus_factor", factor).join(repo_names(events), "repo_id").select("repo_id", "repo_name", "pushers", "pushes", "bus_factor")


def _cell(at: str, span: int) -> Column:
    """Which stretch of ``span`` microseconds a time lies in; times a span apart or less lie in the same or adjacent ones."""
    return F.expr(f"({at} - pmod({at}, {span}L)) div {span}L")


def _close(one: str, other: str, span: int) -> Column:
    return F.abs(F.col(one) - F.col(other)) <= span


def _in_company(given: DataFrame, span: int, repos: int) -> DataFrame:
    """Stars that may be close to another one, of actors with at least ``repos`` of them; the others can't matter."""
    around = F.explode(F.array(*[F.col("cell") + step for step in (-1, 0, 1)])).alias("cell")
    cells = given.groupBy("repo_id", "cell").agg(F.count("*").alias("n"))
    busy = cells.select("repo_id", around, "n").groupBy("repo_id", "cell").agg(F.sum("n").alias("n")).where("n > 1")
    kept = given.join(busy, ["repo_id", "cell"], "left_semi")
    often = kept.groupBy("actor_id").agg(F.count("*").alias("own_stars")).where(F.col("own_stars") >= repos)
    return kept.join(often, "actor_id")


def _met_twice(given: DataFrame, span: int) -> DataFrame:
    """(repo_id, actor_id) of stars close to one of an actor who is close on a second repository too.

    No two actors are paired.  An actor with stars on two repositories is a
    point with two times, in a grid as wide as ``span``.  Points that share a
    cell are close; one alone in its cell looks for company in the eight cells
    around, so a cell is searched eight times at most, however full it is.
    """
    own = given.groupBy("actor_id").agg(F.array_sort(F.collect_list(F.struct("repo_id", "at", "cell"))).alias("own"))
    first = own.select("actor_id", "own", F.posexplode("own").alias("i", "a"))
    both = first.select("actor_id", "a", F.explode(F.filter("own", lambda b: b["repo_id"] > F.col("a.repo_id"))).alias("b"))
    key = ["repo_a", "repo_b", "cell_a", "cell_b"]
    points = both.select("actor_id", *[F.col(f"{side}.{name}").alias(f"{short}_{side}") for side in "ab" for name, short in (("repo_id", "repo"), ("at", "at"), ("cell", "cell"))])
    cells = points.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("actor_id", "at_a", "at_b")).alias("one"))
    shared = points.join(cells.where("n > 1"), key, "left_semi")
    around = F.array(*[F.struct((F.col("cell_a") + i).alias("cell_a"), (F.col("cell_b") + j).alias("cell_b")) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j])
    alone = cells.where("n = 1").select("repo_a", "repo_b", F.col("one.actor_id").alias("actor"), F.col("one.at_a").alias("a"), F.col("one.at_b").alias("b"), F.inline(around))
    joined = alone.join(points, key).where(_close("a", "at_a", span) & _close("b", "at_b", span))
    found = shared.select("repo_a", "repo_b", "actor_id").union(joined.select("repo_a", "repo_b", "actor"))
    return found.select(F.explode(F.array("repo_a", "repo_b")).alias("repo_id"), "actor_id").distinct()


def _met_often(some: DataFrame, given: DataFrame, span: int, repos: int) -> DataFrame:
    """(repo_id, actor_id) of close stars by an actor of ``some`` and one of ``given`` who are close on ``repos`` repositories."""
    around = F.explode(F.array(*[F.col("cell") + step for step in (-1, 0, 1)])).alias("cell")
    left = some.select("repo_id", around, F.col("actor_id").alias("one"), F.col("at").alias("one_at"))
    right = given.select("repo_id", "cell", F.col("actor_id").alias("other"), "at")
    meets = left.join(right, ["repo_id", "cell"]).where(_close("one_at", "at", span) & (F.col("one") != F.col("other"))).select("repo_id", "one", "other")
    often = meets.groupBy("one", "other").agg(F.count("*").alias("n")).where(F.col("n") >= repos)
    return meets.join(often, ["one", "other"], "left_semi").select("repo_id", F.explode(F.array("one", "other")).alias("actor_id")).distinct()


def lockstep_stars(events: DataFrame, hours: int = 24, repos: int = 2) -> DataFrame:
    """Stars per repository, and how many come from accounts that star in lockstep.

    Two stars on a repository are close if at most ``hours`` lie between them.
    Actors are in lockstep if they are close on at least ``repos`` repositories,
    two or more; a star is suspicious if it is close to one by such a partner.

    Actors with few stars are found by their pairs of repositories; the few
    with many are compared with everyone close to them.  Beyond two
    repositories, only stars that are suspicious for two are compared.
    """
    if repos < 2:
        raise ValueError("lockstep needs at least two repositories")
    span = hours * 3_600_000_000
    every = stars(events)
    timed = every.select("repo_id", "actor_id", F.unix_micros("starred_at").alias("at")).withColumn("cell", _cell("at", span))
    shared_root(events.sparkSession)
    given = _in_company(timed, span, repos).checkpoint()
    many = F.col("own_stars") > FEW_STARS
    found = _met_twice(given.where(~many), span).union(_met_often(given.where(many), given, span, 2)).distinct()
    if repos > 2:
        left = given.join(found, ["repo_id", "actor_id"], "left_semi").checkpoint()
        found = _met_often(left, left, span, repos)
    suspicious = found.groupBy("repo_id").agg(F.count("*").alias("suspicious_stars"))
    counts = every.groupBy("repo_id").agg(F.count("*").alias("stars")).join(suspicious, "repo_id", "left")
    counts = counts.withColumn("suspicious_stars", F.coalesce("suspicious_stars", F.lit(0).cast("long")))
    return counts.join(repo_names(events), "repo_id").select(
        "repo_id", "repo_name", "stars", "suspicious_stars", percent("suspicious_stars", "stars").alias("percentage")
    )
