"""Every job with reference SQL returns the same rows as DuckDB over the same raw tables."""

import pytest

from oracle import duck_rows, duckdb_connection, sf_dir, spark_rows
from groovebase.plans import audits, catalogue, identity, ingest, names, overviews, profiles, reports, rollups, sketches, timelines

CASES = [
    (rollups.artist_decade_rollup, rollups.ARTIST_DECADE_ROLLUP_SQL),
    (rollups.deduplicated_artist_decade_rollup, rollups.DEDUPLICATED_ARTIST_DECADE_ROLLUP_SQL),
    (rollups.rollup_busiest_groups, rollups.ROLLUP_BUSIEST_GROUPS_SQL),
    (rollups.merge_rollups, rollups.MERGE_ROLLUPS_SQL),
    (rollups.stored_rollup_repeated_keys, rollups.STORED_ROLLUP_REPEATED_KEYS_SQL),
    (rollups.incremental_rollup_upsert, rollups.INCREMENTAL_ROLLUP_UPSERT_SQL),
    (rollups.upsert_in_memory, rollups.INCREMENTAL_ROLLUP_UPSERT_SQL),
    (profiles.release_status_summary, profiles.RELEASE_STATUS_SUMMARY_SQL),
    (reports.dedupe_labels, reports.DEDUPE_LABELS_SQL),
    (reports.parse_labels, reports.PARSE_LABEL_LINES_SQL),
    (reports.label_lines_dropped, reports.LABEL_LINES_DROPPED_SQL),
    (reports.label_name_conflicts, reports.LABEL_NAME_CONFLICTS_SQL),
    (reports.top_labels_report, reports.TOP_LABELS_REPORT_SQL),
    (reports.label_decade_totals, reports.LABEL_DECADE_TOTALS_SQL),
    (reports.label_decade_genres, reports.LABEL_DECADE_GENRES_SQL),
    (reports.rank_labels_per_decade, reports.RANK_LABELS_PER_DECADE_SQL),
    (reports.top_label_cut_ties, reports.TOP_LABEL_CUT_TIES_SQL),
    (reports.label_share_of_decade, reports.LABEL_SHARE_OF_DECADE_SQL),
    (reports.label_coverage_by_decade, reports.LABEL_COVERAGE_BY_DECADE_SQL),
    (reports.unknown_label_releases, reports.UNKNOWN_LABEL_RELEASES_SQL),
    (reports.top_labels_from_stored_rollup, reports.TOP_LABELS_FROM_STORED_ROLLUP_SQL),
    (reports.top_labels_over_merged_rollup, reports.TOP_LABELS_OVER_MERGED_ROLLUP_SQL),
    (audits.artist_decade_audit, audits.ARTIST_DECADE_AUDIT_SQL),
    (audits.reconcile_rollups, audits.RECONCILE_ROLLUPS_SQL),
    (audits.artist_lookup_compare, audits.ARTIST_LOOKUP_COMPARE_SQL),
    (audits.decade_rule_disagreements, audits.DECADE_RULE_DISAGREEMENTS_SQL),
    (ingest.parse_release_lines, ingest.PARSE_RELEASE_LINES_SQL),
    (ingest.reject_release_lines, ingest.REJECT_RELEASE_LINES_SQL),
    (ingest.parse_rollup_lines_job, ingest.PARSE_ROLLUP_LINES_SQL),
    (ingest.stored_rollup_bad_lines_job, ingest.STORED_ROLLUP_BAD_LINES_SQL),
    (ingest.file_ingest_summary, ingest.FILE_INGEST_SUMMARY_SQL),
    (ingest.late_release_files, ingest.LATE_RELEASE_FILES_SQL),
    (ingest.duplicate_release_lines, ingest.DUPLICATE_RELEASE_LINES_SQL),
    (ingest.duplicate_release_ids, ingest.DUPLICATE_RELEASE_IDS_SQL),
    (profiles.artist_career_span, profiles.ARTIST_CAREER_SPAN_SQL),
    (profiles.label_totals, profiles.LABEL_TOTALS_SQL),
    (profiles.decade_summary, profiles.DECADE_SUMMARY_SQL),
    (profiles.genre_decade_counts, profiles.GENRE_DECADE_COUNTS_SQL),
    (profiles.top_genres_per_decade, profiles.TOP_GENRES_PER_DECADE_SQL),
    (profiles.top_artists_per_decade, profiles.TOP_ARTISTS_PER_DECADE_SQL),
    (profiles.top_artists_per_label, profiles.TOP_ARTISTS_PER_LABEL_SQL),
    (profiles.label_genre_counts, profiles.LABEL_GENRE_COUNTS_SQL),
    (profiles.genre_separator_conflicts, profiles.GENRE_SEPARATOR_CONFLICTS_SQL),
    (profiles.genre_spelling_variants, profiles.GENRE_SPELLING_VARIANTS_SQL),
    (profiles.artist_name_variants, profiles.ARTIST_NAME_VARIANTS_SQL),
    (sketches.heavy_hitter_labels, sketches.HEAVY_HITTER_LABELS_SQL),
    (identity.artist_identity_groups, identity.ARTIST_IDENTITY_GROUPS_SQL),
    (identity.label_alias_groups, identity.LABEL_ALIAS_GROUPS_SQL),
    (catalogue.release_catalogue, catalogue.RELEASE_CATALOGUE_SQL),
    (catalogue.late_file_corrections, catalogue.LATE_FILE_CORRECTIONS_SQL),
    (catalogue.report_changes, catalogue.REPORT_CHANGES_SQL),
    (catalogue.label_roster_changes, catalogue.LABEL_ROSTER_CHANGES_SQL),
    (catalogue.reissued_titles, catalogue.REISSUED_TITLES_SQL),
    (catalogue.genre_pairs, catalogue.GENRE_PAIRS_SQL),
    (overviews.catalogue_subtotals, overviews.CATALOGUE_SUBTOTALS_SQL),
    (profiles.release_field_profile, profiles.RELEASE_FIELD_PROFILE_SQL),
    (timelines.label_active_spells, timelines.LABEL_ACTIVE_SPELLS_SQL),
    (names.artist_name_history, names.ARTIST_NAME_HISTORY_SQL),
]


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.001")


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, con, job, sql):
    df = job(spark, folder)
    assert spark_rows(df) == duck_rows(con, sql, df.columns)


ODD_CASES = [
    (rollups.artist_decade_rollup, rollups.ARTIST_DECADE_ROLLUP_SQL),
    (reports.top_labels_report, reports.TOP_LABELS_REPORT_SQL),
    (audits.artist_decade_audit, audits.ARTIST_DECADE_AUDIT_SQL),
    (ingest.reject_release_lines, ingest.REJECT_RELEASE_LINES_SQL),
    (rollups.merge_rollups, rollups.MERGE_ROLLUPS_SQL),
    (reports.label_name_conflicts, reports.LABEL_NAME_CONFLICTS_SQL),
    (overviews.catalogue_subtotals, overviews.CATALOGUE_SUBTOTALS_SQL),
    (profiles.release_field_profile, profiles.RELEASE_FIELD_PROFILE_SQL),
    (timelines.label_active_spells, timelines.LABEL_ACTIVE_SPELLS_SQL),
    (names.artist_name_history, names.ARTIST_NAME_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows_match_sql(spark, job, sql):
    """The same checks on a copy of the tables with nulls, repeated rows and repeated keys."""
    import os

    folder = sf_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables next to the scale-factor folders")
    df = job(spark, folder)
    assert spark_rows(df) == duck_rows(duckdb_connection(folder), sql, df.columns)
