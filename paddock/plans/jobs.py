"""Runnable jobs: one function per report or table, each taking ``(spark, raw_root)``.

``raw_root`` is a folder holding the eight raw datasets as ``<name>.parquet`` (the Parquet
layout of :mod:`paddock.sources.raw`). Jobs that store tables write them under a fresh folder
inside the shared root named by ``spark.checkpoint.dir`` and return what they stored, read
back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import calendar, careers, intervals, laps, models, outlook, phases, pits, quality, ratings
from paddock.operators import sketches, strategies
from paddock.operators import presentation as P
from paddock.operators import qualifying as qual
from paddock.operators.ingest import ingest, ingest_all as _ingest_all, load_time, read_processed
from paddock.plans import pipeline, seasons, star
from paddock.sources.raw import RawArchive
from paddock.sources.keyed import CHANGE, read_keyed_table
from paddock.sources.schemas import DATASETS
from paddock.streaming import live
from paddock.sources.sinks import new_run_folder, write_table

DATA_SOURCE = "archive"


def _archive(spark: SparkSession, raw_root: str) -> RawArchive:
    return RawArchive(spark, raw_root)


# ---------------------------------------------------------------- ingest


def _ingest_one(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    processed_root = f"{new_run_folder(spark, 'ingest')}/processed"
    ingest(spark, name, raw_root, processed_root, DATA_SOURCE, load_time())
    return read_processed(spark, processed_root, name)


def ingest_circuits(spark: SparkSession, raw_root: str) -> DataFrame:
    return _ingest_one(spark, raw_root, "circuits")


def ingest_races(spark: SparkSession, raw_root: str) -> DataFrame:
    return _ingest_one(spark, raw_root, "races")


def ingest_constructors(spark: SparkSession, raw_root: str) -> DataFrame:
    return _ingest_one(spark, raw_root, "constructors")


def ingest_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    return _ingest_one(spark, raw_root, "drivers")


def ingest_results(spark: SparkSession, raw_root: str) -> DataFrame:
    return _ingest_one(spark, raw_root, "results")


def ingest_pit_stops(spark: SparkSession, raw_root: str) -> DataFrame:
    return _ingest_one(spark, raw_root, "pit_stops")


def ingest_lap_times(spark: SparkSession, raw_root: str) -> DataFrame:
    return _ingest_one(spark, raw_root, "lap_times")


def ingest_qualifying(spark: SparkSession, raw_root: str) -> DataFrame:
    return _ingest_one(spark, raw_root, "qualifying")


def ingest_all(spark: SparkSession, raw_root: str) -> DataFrame:
    processed_root = f"{new_run_folder(spark, 'ingest-all')}/processed"
    return _ingest_all(spark, raw_root, processed_root, DATA_SOURCE)


def refresh_all(spark: SparkSession, raw_root: str) -> DataFrame:
    run = new_run_folder(spark, "refresh")
    return pipeline.refresh_all(
        spark, raw_root, f"{run}/processed", f"{run}/presentation", DATA_SOURCE
    )


# ---------------------------------------------------------------- presentation


def race_results(spark: SparkSession, raw_root: str) -> DataFrame:
    presentation_root = f"{new_run_folder(spark, 'race-results')}/presentation"
    df = pipeline.race_results_from_raw(_archive(spark, raw_root))
    return spark.read.parquet(pipeline.write_race_results(df, presentation_root)[0])


def _stored_standings(spark: SparkSession, raw_root: str, name: str, build) -> DataFrame:
    path = f"{new_run_folder(spark, name)}/presentation/{name}"
    write_table(build(pipeline.race_results_from_raw(_archive(spark, raw_root))), path)
    return spark.read.parquet(path)


def driver_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    return _stored_standings(spark, raw_root, "driver_standings", P.driver_standings)


def constructor_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    return _stored_standings(spark, raw_root, "constructor_standings", P.constructor_standings)


def _era(spark: SparkSession, raw_root: str, report: str) -> DataFrame:
    key, first, last = P.ERAS[report]
    return P.dominance(pipeline.race_results_from_raw(_archive(spark, raw_root)), key, first, last)


def dominant_drivers_recent(spark: SparkSession, raw_root: str) -> DataFrame:
    return _era(spark, raw_root, "dominant_drivers_recent")


def dominant_drivers_earlier(spark: SparkSession, raw_root: str) -> DataFrame:
    return _era(spark, raw_root, "dominant_drivers_earlier")


def dominant_teams_recent(spark: SparkSession, raw_root: str) -> DataFrame:
    return _era(spark, raw_root, "dominant_teams_recent")


def dominant_teams_earlier(spark: SparkSession, raw_root: str) -> DataFrame:
    return _era(spark, raw_root, "dominant_teams_earlier")


def race_results_peek(spark: SparkSession, raw_root: str) -> DataFrame:
    """Any ten rows of race_results, all columns: a preview before running a report."""
    return pipeline.race_results_from_raw(_archive(spark, raw_root)).limit(10)


def season_champions(spark: SparkSession, raw_root: str) -> DataFrame:
    standings = P.driver_standings(pipeline.race_results_from_raw(_archive(spark, raw_root)))
    return P.champions(standings).drop("rank")


def constructor_champions(spark: SparkSession, raw_root: str) -> DataFrame:
    standings = P.constructor_standings(pipeline.race_results_from_raw(_archive(spark, raw_root)))
    return P.champions(standings).drop("rank")


def top3_drivers_per_season(spark: SparkSession, raw_root: str) -> DataFrame:
    standings = P.driver_standings(pipeline.race_results_from_raw(_archive(spark, raw_root)))
    return P.champions(standings, top=3)


def dominance_by_decade(spark: SparkSession, raw_root: str) -> DataFrame:
    return P.dominance_by_decade(pipeline.race_results_from_raw(_archive(spark, raw_root)))


def points_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    return P.points_rollup(pipeline.race_results_from_raw(_archive(spark, raw_root)))


def season_points_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reconcile the three stored presentation tables; fails the run on any disagreement."""
    root = f"{new_run_folder(spark, 'reconcile')}/presentation"
    paths = pipeline.build_presentation(
        spark, pipeline.race_results_from_raw(_archive(spark, raw_root)), root
    )
    check = P.season_points_reconciliation(
        *(spark.read.parquet(paths[name][0]) for name in pipeline.PRESENTATION_TABLES)
    )
    return P.assert_consistent(check)


# ---------------------------------------------------------------- careers and seasons


def driver_career_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.driver_career_summary(a.results, a.races)


def constructor_season_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.constructor_season_summary(a.results, a.races, a.constructors)


def win_streaks(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.win_streaks(a.results, a.races)


def teammate_head_to_head(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.teammate_head_to_head(a.results, a.races)


def teammate_qualifying_battle(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.teammate_qualifying_battle(a.qualifying, a.races)


def driver_team_history(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.driver_team_history(a.results, a.races)


def positions_gained(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.positions_gained(_archive(spark, raw_root).results)


def circuit_specialists(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.circuit_specialists(a.results, a.races, a.circuits)


def fastest_lap_speed_records(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.fastest_lap_speed_records(a.results, a.races, a.circuits)


def winning_margins(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.winning_margins(a.results, a.races)


def grid_penalties(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.grid_penalties(a.results, a.qualifying)


def race_winners(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.race_winners(a.results, a.races, a.drivers, a.constructors)


def driver_age_at_first_win(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.driver_age_at_first_win(a.results, a.races, a.drivers)


def championship_progression(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.championship_progression(a.results, a.races)


def season_rank_movement(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.season_rank_movement(a.results, a.races)


def driver_points_by_decade(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.driver_points_by_decade(a.results, a.races)


# ---------------------------------------------------------------- laps and pit stops


def fastest_lap_per_race(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.fastest_lap_per_race(_archive(spark, raw_root).lap_times)


def driver_race_pace(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.driver_race_pace(_archive(spark, raw_root).lap_times)


def lead_changes(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.lead_changes(_archive(spark, raw_root).lap_times)


def overtakes_per_race(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.overtakes_per_race(_archive(spark, raw_root).lap_times)


def gap_to_leader(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.gap_to_leader(_archive(spark, raw_root).lap_times)


def stints(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return laps.stints(a.lap_times, a.pit_stops)


def tyre_degradation(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return laps.tyre_degradation(a.lap_times, a.pit_stops)


def neutralized_laps(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.neutralized_laps(_archive(spark, raw_root).lap_times)


def lap_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.lap_gaps(_archive(spark, raw_root).lap_times)


def dedupe_lap_times(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store the deduplicated lap table, replacing any previous copy, and read it back."""
    path = f"{new_run_folder(spark, 'dedupe-laps')}/processed/lap_times_unique"
    write_table(laps.dedupe_lap_times(_archive(spark, raw_root).lap_times), path)
    return spark.read.parquet(path)


def pit_stop_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return pits.pit_stop_summary(_archive(spark, raw_root).pit_stops)


def undercut_attempts(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return pits.undercut_attempts(a.lap_times, a.pit_stops)


def pit_crew_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return pits.pit_crew_performance(a.pit_stops, a.results, a.races)


# ---------------------------------------------------------------- qualifying


def qualifying_best_times(spark: SparkSession, raw_root: str) -> DataFrame:
    return qual.qualifying_best_times(_archive(spark, raw_root).qualifying)


def qualifying_gap_to_pole(spark: SparkSession, raw_root: str) -> DataFrame:
    return qual.qualifying_gap_to_pole(_archive(spark, raw_root).qualifying)


def pole_to_win_conversion(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return qual.pole_to_win_conversion(a.qualifying, a.results, a.races)


# ---------------------------------------------------------------- calendar and venues


def race_venues(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return calendar.race_venues(a.races, a.circuits)


def race_calendar(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return calendar.race_calendar(a.races, a.circuits)


def circuit_usage(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return calendar.circuit_usage(a.circuits, a.races)


def circuit_lap_records(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return calendar.circuit_lap_records(a.lap_times, a.races)


# ---------------------------------------------------------------- data quality


def raw_null_report(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return quality.raw_null_report({name: a.table(name) for name in DATASETS})


def quarantine_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the clean and the quarantined results tables; return the quarantined rows."""
    a = _archive(spark, raw_root)
    run = new_run_folder(spark, "quarantine")
    classified_path = f"{run}/classified"
    # One pass classifies every row; both tables are then cut from the stored classification.
    write_table(quality.classify_results(a.results, a.races, a.drivers, a.constructors), classified_path)
    classified = spark.read.parquet(classified_path)
    write_table(quality.clean(classified), f"{run}/processed/results_clean")
    write_table(quality.quarantined(classified), f"{run}/processed/results_quarantine")
    return spark.read.parquet(f"{run}/processed/results_quarantine")


def duplicate_dimension_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return quality.duplicate_dimension_keys({name: a.table(name) for name in quality.DIMENSION_KEYS})


def namesake_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.namesake_drivers(_archive(spark, raw_root).drivers)


def lap_count_mismatch(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return quality.lap_count_mismatch(a.results, a.lap_times)


# ---------------------------------------------------------------- season-partitioned storage

RELOAD_FIRST_SEASON, RELOAD_LAST_SEASON = 2020, 2026


def race_results_by_season(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store race_results partitioned by season and read it back."""
    path = f"{new_run_folder(spark, 'by-season')}/presentation/race_results_by_season"
    seasons.store_by_season(pipeline.race_results_from_raw(_archive(spark, raw_root)), path)
    return seasons.read_by_season(spark, path)


def reload_seasons(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store race_results by season, then rebuild only seasons 2020 to 2026 in place."""
    run = new_run_folder(spark, "reload")
    path = f"{run}/presentation/race_results_by_season"
    fresh = pipeline.race_results_from_raw(_archive(spark, raw_root))
    seasons.store_by_season(fresh, path)
    seasons.reload_seasons(
        spark, fresh, path, f"{run}/staging/race_results_by_season",
        RELOAD_FIRST_SEASON, RELOAD_LAST_SEASON,
    )
    return seasons.read_by_season(spark, path)


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_drivers_per_season(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return sketches.approx_distinct_drivers_per_season(a.results, a.races)


def approx_lap_time_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return sketches.approx_lap_time_quantiles(a.lap_times, a.races)


# ---------------------------------------------------------------- live timing (streaming)


def _live_upsert(spark, label: str, updates, keys: list[str], source: DataFrame, one_row_per_key=True):
    run = new_run_folder(spark, label)
    live.replay(source, lambda partitions: live.upsert_sink(
        updates, f"{run}/sink", f"{run}/checkpoint", keys, one_row_per_key=one_row_per_key,
        state_partitions=partitions,
    ))
    return read_keyed_table(spark, f"{run}/sink", keys)


def live_positions_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    laps_in = live.lap_stream(spark, live.table_files(raw_root, "lap_times"))
    return _live_upsert(
        spark, "live-positions", live.latest_positions(laps_in), ["race_id", "driver_id"],
        _archive(spark, raw_root).lap_times,
    )


def live_fastest_lap_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    laps_in = live.lap_stream(spark, live.table_files(raw_root, "lap_times"))
    return _live_upsert(
        spark, "live-fastest", live.fastest_laps(laps_in), ["race_id"],
        _archive(spark, raw_root).lap_times, one_row_per_key=False,
    )


def live_pit_counts_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    stops_in = live.pit_stream(spark, live.table_files(raw_root, "pit_stops"))
    return _live_upsert(
        spark, "live-pits", live.pit_counts(stops_in), ["race_id", "driver_id"],
        _archive(spark, raw_root).pit_stops,
    )


def live_stints(spark: SparkSession, raw_root: str) -> DataFrame:
    run = new_run_folder(spark, "live-stints")
    live.replay(_archive(spark, raw_root).lap_times, lambda partitions: live.stints_sink(
        live.lap_stream(spark, live.table_files(raw_root, "lap_times")),
        live.pit_stream(spark, live.table_files(raw_root, "pit_stops")), run, f"{run}/checkpoint",
        state_partitions=partitions,
    ))
    return read_keyed_table(spark, f"{run}/stints", live.STINT_KEY)


def stream_lap_dedupe(spark: SparkSession, raw_root: str) -> DataFrame:
    run = new_run_folder(spark, "lap-feed")
    laps_in = live.lap_stream(spark, live.table_files(raw_root, "lap_times"))
    live.replay(_archive(spark, raw_root).lap_times, lambda partitions: live.append_sink(
        laps_in, f"{run}/sink", f"{run}/checkpoint", new_rows=live.unique_laps, state_partitions=partitions,
    ))
    return spark.read.parquet(f"{run}/sink").drop(CHANGE)


# ---------------------------------------------------------------- ratings and models


def teammate_components(spark: SparkSession, raw_root: str) -> DataFrame:
    return ratings.teammate_components(_archive(spark, raw_root).results)


def driver_distance(spark: SparkSession, raw_root: str) -> DataFrame:
    return ratings.driver_distance(_archive(spark, raw_root).results)


def head_to_head_pagerank(spark: SparkSession, raw_root: str) -> DataFrame:
    return ratings.head_to_head_pagerank(_archive(spark, raw_root).results)


def driver_elo_ratings(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return ratings.driver_elo_ratings(a.results, a.races)


def win_probability_from_grid(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.win_probability_from_grid(_archive(spark, raw_root).results)


def driver_car_effects(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return models.driver_car_effects(a.lap_times, a.results, a.races)


def finish_position_model(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return models.finish_position_model(a.results, a.qualifying, a.races)


def lap_time_forecast(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return models.lap_time_forecast(a.lap_times, a.pit_stops, a.races)


def constructor_reliability(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.constructor_reliability(a.results, a.races)


def driver_consistency(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.driver_consistency(a.results, a.races)


def qualifying_to_race_pace(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return qual.qualifying_to_race_pace(a.qualifying, a.lap_times, a.races)


def teammate_pace_gap(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return laps.teammate_pace_gap(a.lap_times, a.results, a.races)


def safety_car_impact(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return laps.safety_car_impact(a.lap_times, a.pit_stops)


def overtakes_under_green(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return laps.overtakes_under_green(a.lap_times, a.pit_stops, a.races)


# ---------------------------------------------------------------- outlook, strategy and references


def broken_references(spark: SparkSession, raw_root: str) -> DataFrame:
    archive = _archive(spark, raw_root)
    return quality.broken_references({name: archive.table(name) for name in DATASETS})


def stop_strategy_outcomes(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return pits.stop_strategy_outcomes(a.results, a.races, a.pit_stops)


def championship_what_if(spark: SparkSession, raw_root: str) -> DataFrame:
    scales = spark.read.parquet(f"{raw_root}/points_scales.parquet")
    return P.championship_what_if(pipeline.race_results_from_raw(_archive(spark, raw_root)), scales)


def pre_race_form(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return outlook.pre_race_form(a.results, a.races)


def title_odds(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return outlook.title_odds(a.results, a.races)


def title_decided(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return outlook.title_decided(a.results, a.races, spark.read.parquet(f"{raw_root}/points_scales.parquet"))


def pace_changes(spark: SparkSession, raw_root: str) -> DataFrame:
    return phases.pace_changes(_archive(spark, raw_root).lap_times)


def era_report_intervals(spark: SparkSession, raw_root: str) -> DataFrame:
    return intervals.era_report_intervals(pipeline.race_results_from_raw(_archive(spark, raw_root)))


def season_sketches(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store one summary per season, then answer every range of seasons from the stored ones."""
    a = _archive(spark, raw_root)
    path = f"{new_run_folder(spark, 'season-summaries')}/season_summaries"
    write_table(sketches.season_summaries(a.lap_times, a.races), path)
    return sketches.season_ranges(spark.read.parquet(path))


def strategy_patterns(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return strategies.strategy_patterns(a.results, a.lap_times, a.pit_stops)


def retirement_causes(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.retirement_causes(a.results, a.races, spark.read.parquet(f"{raw_root}/status.parquet"))


def record_progression(spark: SparkSession, raw_root: str) -> DataFrame:
    a = _archive(spark, raw_root)
    return careers.record_progression(a.results, a.races)


def star_schema(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish the star schema and return its fact table."""
    return star.publish(spark, _archive(spark, raw_root), f"{new_run_folder(spark, 'star')}/star")
