"""Run a job on files: ``python -m cirrus JOB INPUT... OUTPUT``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cirrus.plans import graph_jobs, page_jobs, text, weather_jobs

JOBS = {
    "station-tmax-report": weather_jobs.station_tmax_report_job,
    "station-min-max-report": weather_jobs.station_min_max_report_job,
    "station-year-series-report": weather_jobs.station_year_series_report_job,
    "station-days": weather_jobs.station_days_job,
    "station-month-anomalies": weather_jobs.station_month_anomalies_job,
    "station-breaks": weather_jobs.station_breaks_job,
    "station-heat-waves": weather_jobs.station_heat_waves_job,
    "station-quantiles": weather_jobs.station_quantiles_job,
    "word-count": text.word_count_job,
    "word-pairs": text.word_pairs_job,
    "repeated-passages": text.repeated_passages_job,
    "link-graph": graph_jobs.link_graph_job,
    "top-pages": graph_jobs.top_pages_job,
    "top-pages-by-row": graph_jobs.top_pages_by_row_job,
    "top-pages-by-column": graph_jobs.top_pages_by_column_job,
    "page-search-index": page_jobs.page_search_index_job,
    "related-pages": page_jobs.related_pages_job,
    "missing-pages": page_jobs.missing_pages_job,
    "rank-traps": page_jobs.rank_traps_job,
    "core-pages": page_jobs.core_pages_job,
    "page-topics": page_jobs.page_topics_job,
    "page-ranks": page_jobs.page_ranks_job,
    "rank-changes": page_jobs.rank_changes_job,
}


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cirrus", description="Run a job on files.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("inputs", nargs="+", metavar="input", help="file or folder; several form one input")
    parser.add_argument("output", help="folder for the result")
    parser.add_argument("--overwrite", action="store_true", help="replace an earlier result")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(f"cirrus {given.job}").getOrCreate()
    JOBS[given.job](spark, given.inputs, given.output, overwrite=given.overwrite)


if __name__ == "__main__":
    main()
