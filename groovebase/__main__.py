"""Command line: run one job, the whole workflow or one step of it, or the streaming ingest.

    spark-submit groovebase/__main__.py job top_labels_report DATA_DIR OUT_DIR [--format parquet|json|csv]
    spark-submit groovebase/__main__.py workflow RELEASES LABELS REPORT LABELS_OUT [--rollup ROLLUP] [--validated DIR] [--input text|lines]
    spark-submit groovebase/__main__.py rollup RELEASES ROLLUP_OUT [--input text|lines]
    spark-submit groovebase/__main__.py report ROLLUP LABELS REPORT_OUT [--input text|lines]
    spark-submit groovebase/__main__.py audit-csv CSV_DIR GROUPS_OUT REJECTS_OUT [--input text|lines]
    spark-submit groovebase/__main__.py stream LANDING OUT CHECKPOINT [--labels LABEL_DIR] [--input lines|text]
    python -m groovebase list

``DATA_DIR`` holds the raw line tables as ``<table>.parquet``. Every run
writes to a new folder, ``written=<time>``, below the output folders and removes
nothing; the newest one counts.
"""

from __future__ import annotations

import argparse
import sys

from groovebase.plans import (
    audits,
    catalogue,
    identity,
    influence,
    ingest,
    names,
    overviews,
    profiles,
    reports,
    rollups,
    sketches,
    timelines,
    titles,
    workflow,
)

JOBS = {
    fn.__name__: fn
    for module in (rollups, reports, audits, ingest, profiles, sketches, identity, catalogue, influence, names, overviews, timelines, titles)
    for fn in vars(module).values()
    if callable(fn)
    and getattr(fn, "__module__", "") == module.__name__
    and not fn.__name__.startswith("_")
    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="groovebase", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("data_dir")
    job.add_argument("out_dir")
    job.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    flow = sub.add_parser("workflow", help="releases and labels in, rollup and ordered report out")
    flow.add_argument("releases")
    flow.add_argument("labels")
    flow.add_argument("report")
    flow.add_argument("labels_out")
    flow.add_argument("--rollup")
    flow.add_argument("--validated", help="folder for the validated lines; validation=rejected is the quarantine")
    flow.add_argument("--input", default="auto", choices=["auto", "text", "lines"])
    for name, folders, text in (
        ("rollup", ["releases", "rollup_out"], "release files in, ordered rollup text out"),
        ("report", ["rollup", "labels", "report_out"], "stored rollup and label text in, ordered report out"),
        ("audit-csv", ["csv_dir", "groups_out", "rejects_out"], "CSV files in, groups and unreadable lines out"),
    ):
        step = sub.add_parser(name, help=text)
        for folder in folders:
            step.add_argument(folder)
        step.add_argument("--input", default="text", choices=["text", "lines"])
    stream = sub.add_parser("stream", help="ingest the files that have landed, then stop")
    stream.add_argument("landing")
    stream.add_argument("out")
    stream.add_argument("checkpoint")
    stream.add_argument("--labels", help="label files or line table, for the per-batch report")
    stream.add_argument("--input", default="lines", choices=["lines", "text"])
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from groovebase.runs import new_run
    from groovebase.session import build_session

    spark = build_session()
    if args.command == "job":
        df = JOBS[args.name](spark, args.data_dir)
        df.write.format(args.format).save(new_run(args.out_dir))
    elif args.command == "workflow":
        workflow.run_release_report(
            spark,
            args.releases,
            args.labels,
            args.report,
            args.labels_out,
            args.rollup,
            input_format=args.input,
            validated_dir=args.validated,
        )
    elif args.command == "rollup":
        workflow.write_rollup_folder(spark, args.releases, args.rollup_out, args.input)
    elif args.command == "report":
        workflow.run_report_job(spark, args.rollup, args.labels, args.report_out, args.input)
    elif args.command == "audit-csv":
        workflow.run_csv_audit(spark, args.csv_dir, args.groups_out, args.rejects_out, input_format=args.input).show(truncate=False)
    elif args.command == "stream":
        from groovebase.operators.labels import dedupe_labels
        from groovebase.sources.labels import parse_label_lines
        from groovebase.sources.lines import read_lines
        from groovebase.streaming.ingest import start_release_stream

        labels = dedupe_labels(parse_label_lines(read_lines(spark, args.labels))) if args.labels else None
        query = start_release_stream(spark, args.landing, args.out, args.checkpoint, labels=labels, input_format=args.input)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
