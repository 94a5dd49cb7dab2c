"""Margin policies: how far each SKU's target margin moves this week.

All four seasonal segments are revised in one pass over one DataFrame: the policy parameters of
each row are chosen by its ``segment`` column, so the catalogue is scanned once and no segment
needs its own plan. Each step is a separate ``withColumns`` stage; a clamp reads its input twice,
and staging keeps the generated expression linear instead of doubling at every clamp.

Comparisons follow the run's rule that a test on a missing value is false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.config import CarryoverPolicy, LadderPolicy, PacePolicy, RunConfig
from pricewright.functions.compiled import per_config
from pricewright.functions import (
    ieee_divide,
    keep_if,
    nan_to_null,
    round_half_even,
    select_by_rules,
    weeks_between,
)
from pricewright.operators.joins import join_by_key


def _seg(name: str) -> Column:
    return F.col("segment") == F.lit(name)


def _pace_policies(cfg: RunConfig) -> list[tuple[str, PacePolicy]]:
    return [("new", cfg.new), ("current", cfg.current)]


def _ladder_policies(cfg: RunConfig) -> list[tuple[str, LadderPolicy]]:
    return [("last", cfg.last), ("old", cfg.old)]


def _month_map(months: dict[str, int]) -> Column:
    items = []
    for subcat, month in months.items():
        items += [F.lit(subcat), F.lit(month)]
    return F.create_map(*items)


def _adjusted_date(cfg: RunConfig) -> Column:
    key = F.lower(F.col("subcat"))
    month = select_by_rules(
        [(_seg(seg), F.try_element_at(_month_map(p.months), key)) for seg, p in _pace_policies(cfg)])
    year = select_by_rules([(_seg(seg), F.lit(p.calendar_year)) for seg, p in _pace_policies(cfg)])
    start = F.make_date(year, month, F.lit(1))
    adjusted = (F.when(month.isNotNull(), F.greatest(F.col("publishing_day"), start))
                .otherwise(F.col("publishing_day")))
    in_pace = F.col("segment").isin(*[seg for seg, _ in _pace_policies(cfg)])
    return F.when(in_pace, adjusted)


def seasonal_start_date(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """``adjusted_date``: selling starts no earlier than the subcategory's peak month.

    The subcategory is matched lower-cased and untrimmed against the segment's calendar; an
    unmapped or NULL subcategory keeps ``publishing_day``. Only pace segments get a date.
    """
    return df.withColumn("adjusted_date", _adjusted_date(cfg))


def _goal(cfg: RunConfig, attr: str) -> Column:
    rules = []
    for seg, policy in _pace_policies(cfg):
        for group, goal in policy.goals.items():
            rules.append((_seg(seg) & (F.col("season_group") == group),
                          F.lit(getattr(goal, attr)).cast("double")))
        rules.append((_seg(seg), F.lit(getattr(policy.default_goal, attr)).cast("double")))
    return select_by_rules(rules)


def _ladder_rules(cfg: RunConfig) -> tuple[list, list]:
    st, group, gm = F.col("actual_st"), F.col("season_group"), F.col("actual_gm_im")
    tm_rules, step_rules = [], []
    for seg, policy in _ladder_policies(cfg):
        for rung in policy.rungs:
            test = st < rung.st_below if rung.st_below is not None else st <= rung.st_at_most
            cond = _seg(seg) & (group == rung.group) & test
            tm_rules.append((cond, gm if rung.calculated_tm is None else F.lit(rung.calculated_tm)))
            step_rules.append((cond, F.lit(rung.max_reduction)))
        tm_rules.append((_seg(seg), F.lit(0.0)))
        step_rules.append((_seg(seg), F.lit(0.0)))
    return tm_rules, step_rules


def _season_end(cfg: RunConfig) -> Column:
    return select_by_rules(
        [(_seg(seg), F.lit(p.season_end).cast("date")) for seg, p in _pace_policies(cfg)])


def _burn_weeks(cfg: RunConfig) -> Column:
    """Weeks left in the current season: the margin above the floor is spread over them, for
    the new season too."""
    end = cfg.burn_end_date or cfg.current.season_end
    return weeks_between(F.lit(end).cast("date"), F.lit(cfg.calc_date).cast("date"))


def _restricted_override(cfg: RunConfig, margin: Column) -> Column:
    """``margin``, or for the restricted group the margin of a share of list price.

    It overrides rather than floors. The catalogue filter removes that group, so in the standard run this
    changes nothing.
    """
    restricted = F.col("season_group") == cfg.restricted_group
    min_price = F.when(restricted, F.col("pb_row1") * cfg.restricted_floor_share).otherwise(F.lit(0.0))
    min_tm = F.when(restricted, nan_to_null(F.lit(1.0) - ieee_divide(
        "eur_cost_price", F.col("pb_row1") * cfg.restricted_floor_share))).otherwise(F.lit(0.0))
    return keep_if(min_price == 0, margin, min_tm)


@per_config
def _seasonal_stages(cfg: RunConfig) -> list[dict[str, Column]]:
    """The seasonal policy as projection stages, one per level of dependency."""
    calc_day = F.lit(cfg.calc_date).cast("date")
    gm, st = F.col("actual_gm_im"), F.col("actual_st")
    tm_rules, step_rules = _ladder_rules(cfg)
    calc, stepped = F.col("calculated_tm"), nan_to_null(gm + F.col("max_reduction"))
    lift = select_by_rules([(_seg(seg), F.lit(p.lift_to_target)) for seg, p in _ladder_policies(cfg)],
                           F.lit(False))
    hold = F.when(lift, (F.col("_l") < gm) | (gm < calc)).otherwise(F.col("_l") < gm)
    behind = ieee_divide(nan_to_null(F.col("target") - st), "goal_perc_st_weekly")
    pace_r = keep_if(F.col("_r") >= F.col("eos_tm"), "_r", "eos_tm")
    chosen = F.when(F.col("segment").isin("new", "current"), pace_r).otherwise(F.col("_l"))
    return [
        {"adjusted_date": _adjusted_date(cfg),
         "eos_st_goal": _goal(cfg, "eos_st_goal"),
         "eos_tm": _goal(cfg, "eos_tm"),
         "max_reduction": F.coalesce(_goal(cfg, "max_reduction"),
                                     select_by_rules(step_rules).cast("double")),
         "calculated_tm": select_by_rules(tm_rules).cast("double")},
        {"possible_weeks": weeks_between(_season_end(cfg), F.col("adjusted_date")),
         "online_weeks": round_half_even(weeks_between(calc_day, F.col("adjusted_date")), 0),
         "tm_margin": nan_to_null(gm - F.col("eos_tm")),
         "_l": keep_if(calc > stepped, calc, stepped)},
        {"goal_perc_st_weekly": ieee_divide("eos_st_goal", "possible_weeks"),
         "tm_margin_week": ieee_divide("tm_margin", _burn_weeks(cfg)),
         "_l": keep_if(hold, "_l", gm)},
        {"target": nan_to_null(F.col("goal_perc_st_weekly") * F.col("online_weeks")),
         "_l": keep_if(F.col("pb_im") > 0, "_l", calc)},
        {"weeks_behind_st": F.when(st > F.col("target"), F.lit(0.0)).otherwise(behind)},
        {"tm_reduction": nan_to_null(F.col("weeks_behind_st") * F.col("tm_margin_week"))},
        {"tm_reduction": keep_if(F.col("max_reduction") < F.col("tm_reduction"),
                                 "max_reduction", "tm_reduction")},
        {"_r": round_half_even(nan_to_null(gm - F.col("tm_reduction")), 3)},
        {"_r": keep_if(gm >= F.col("_r"), "_r", gm)},
        {"new_margin": _restricted_override(cfg, chosen),
         "margin_known": _margin_known(cfg)},
        {"tm_diff": nan_to_null(F.col("new_margin") - gm)},
    ]


def _keeps_margin_first(cfg: RunConfig) -> Column:
    """True where the first matching ladder rung keeps the current margin as its target.

    Within a group the rungs test sell-through against rising bounds, so failing every earlier
    rung and passing this one is a range test on ``actual_st``.
    """
    st, group = F.col("actual_st"), F.col("season_group")
    arms = []
    for seg, policy in _ladder_policies(cfg):
        for g in dict.fromkeys(r.group for r in policy.rungs):
            lower = None
            for rung in (r for r in policy.rungs if r.group == g):
                test = st < rung.st_below if rung.st_below is not None else st <= rung.st_at_most
                if rung.calculated_tm is None:
                    cond = _seg(seg) & (group == g) & test
                    if lower is not None:
                        cond = cond & lower
                    arms.append(cond)
                failed = st >= rung.st_below if rung.st_below is not None else st > rung.st_at_most
                lower = failed if lower is None else lower & failed
    out = F.lit(False)
    for arm in arms:
        out = out | F.coalesce(arm, F.lit(False))
    return out


def _margin_known(cfg: RunConfig) -> Column:
    """Whether ``new_margin`` is non-NULL, stated from the policy's inputs.

    Pace margins are never missing (the floor comes last). A ladder margin with a positive IM
    price is missing exactly when the current margin is; otherwise the margin is the rung's
    target, missing only when the first matching rung keeps a missing current margin. The
    restricted override replaces the margin where it applies. Filters on this flag stay small
    when Catalyst pushes them toward the scan, unlike filters on the margin itself, whose staged
    clamps multiply when inlined.
    """
    gm_known = F.col("actual_gm_im").isNotNull()
    positive_im = F.coalesce(F.col("pb_im") > 0, F.lit(False))
    ladder = gm_known | (~positive_im & ~_keeps_margin_first(cfg))
    known = F.when(F.col("segment").isin("new", "current"), F.lit(True)).otherwise(ladder)
    restricted = F.col("season_group") == cfg.restricted_group
    min_price = F.when(restricted, F.col("pb_row1") * cfg.restricted_floor_share).otherwise(F.lit(0.0))
    min_tm = _restricted_override(cfg, F.lit(0.0))
    return F.when(min_price == 0, known).otherwise(min_tm.isNotNull())


def revise_seasonal_margins(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Revise the margin of every seasonal row under its segment's policy, in one pass.

    New and current seasons use the pace policy; last and old seasons the sell-through ladder.
    Needs ``segment``, ``season_group``, ``subcat``, ``publishing_day``, ``actual_gm_im``,
    ``actual_st``, ``pb_im``, ``pb_row1`` and ``eur_cost_price``. Independent columns share a
    projection, so the plan has one stage per level of dependency and no shuffle.
    """
    for stage in _seasonal_stages(cfg):
        df = df.withColumns(stage)
    return df.drop("_r", "_l")


def _cover_rules(policy: CarryoverPolicy) -> list[tuple[Column, object]]:
    status, qty, cover = F.col("co_status"), F.col("available_qty"), F.col("coverage")
    out = []
    for rule in policy.rules:
        cond = status == rule.status
        if rule.min_qty is not None:
            cond = cond & (qty > rule.min_qty)
        if rule.cover_above is not None:
            cond = cond & (cover > rule.cover_above)
        if rule.cover_below is not None:
            cond = cond & (cover < rule.cover_below)
        out.append((cond, rule))
    return out


@per_config
def _carryover_stages(cfg: RunConfig) -> list[dict[str, Column]]:
    policy = cfg.carryover
    gm = F.col("actual_gm_im")
    rules = _cover_rules(policy)
    tm_rules = [(c, gm + r.uplift if r.calculated_tm is None else F.lit(r.calculated_tm))
                for c, r in rules]
    step_rules = [(c, F.lit(r.max_reduction)) for c, r in rules]
    exempt = F.lit(False)
    for c, r in rules:
        if r.exempt_from_ceiling:
            exempt = exempt | c
    stepped = nan_to_null(gm + F.col("max_reduction"))
    floor = F.lit(policy.margin_floor)
    capped = keep_if(F.col("_exempt") | (F.col("new_margin") <= gm), "new_margin", gm)
    return [
        {"calculated_tm": nan_to_null(select_by_rules(tm_rules, gm)),
         "max_reduction": select_by_rules(step_rules, F.lit(0.0)).cast("double"),
         "_exempt": exempt},
        {"new_margin": keep_if(F.col("calculated_tm") < stepped, stepped, "calculated_tm")},
        {"new_margin": keep_if(F.col("new_margin") > floor, "new_margin", floor)},
        {"new_margin": _restricted_override(cfg, capped)},
        {"tm_diff": nan_to_null(F.col("new_margin") - gm)},
    ]


def revise_carryover(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Carry-over policy from status and weeks of cover.

    The first matching rule gives a target margin and a step; no match keeps the margin. The
    margin moves at most one step toward the target, never below the floor, and never above the
    current margin unless the matching rule is exempt from that ceiling.
    """
    for stage in _carryover_stages(cfg):
        df = df.withColumns(stage)
    return df.drop("_exempt")


def ratchet_to_archive(df: DataFrame, archive: DataFrame, previous_date: str | Column | None,
                       missing_price: float = 100000.0) -> DataFrame:
    """Hold ``pb_im`` at the previous run's archived IM price when that was lower.

    ``archive`` rows of ``previous_date`` are matched by exact SKU; each match gives one row and
    no match one row. A missing or NULL archived price counts as ``missing_price``; a NULL
    ``pb_im`` stays NULL. Adds ``pb_im_arc_used`` and keeps the original price as ``pb_im_before``.
    """
    prev = archive.select("sku", "pb_im_arc", "calc_date")
    if previous_date is None:
        prev = prev.where(F.lit(False))
    else:
        day = previous_date if isinstance(previous_date, Column) else F.lit(previous_date).cast("date")
        prev = prev.where(F.col("calc_date") == day)
    joined = join_by_key(df, prev.select("sku", F.col("pb_im_arc").alias("_arc_price")))
    used = F.coalesce(F.col("_arc_price"), F.lit(missing_price))
    return (joined.withColumn("pb_im_arc_used", used)
                  .withColumn("pb_im_before", F.col("pb_im"))
                  .withColumn("pb_im", keep_if(F.col("pb_im") > F.col("pb_im_arc_used"),
                                               "pb_im_arc_used", "pb_im"))
                  .drop("_arc_price"))


def previous_run_date(archive: DataFrame, calc_date: str) -> Column:
    """Latest archive ``calc_date`` before ``calc_date``, as a one-value scalar subquery column."""
    return (archive.where(F.col("calc_date") < F.lit(calc_date).cast("date"))
            .agg(F.max("calc_date")).scalar())
