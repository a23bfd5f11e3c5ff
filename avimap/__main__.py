"""Command-line jobs: ``python -m avimap <job> ...``.

Each job reads its inputs, runs on the session Spark provides (for
``spark-submit`` the cluster's), and writes its output location:

    prepare        SIGHTINGS ZONES OUT [--csv]     tag sightings, write the prepared table
    share-layer    PREPARED ZONES OUT [--species]  one species' share layer as a shapefile set
    period-totals  PREPARED OUT [--start --end]    species totals between two dates, one CSV file
    range-report   PREPARED OUT [--start --end --box XMIN YMIN XMAX YMAX]
    classify       PREPARED OUT [--seed]           tune, train, evaluate; metrics as Parquet
    boundaries     ARCHIVES OUT                    zipped shapefiles to a Parquet zone table
"""

from __future__ import annotations

import argparse
import sys

from avimap.plans.zone_share import DEFAULT_SPECIES


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="avimap", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("prepare")
    a.add_argument("sightings")
    a.add_argument("zones")
    a.add_argument("out")
    a.add_argument("--csv", action="store_true", help="the sightings are a headered CSV export")
    a = sub.add_parser("share-layer")
    a.add_argument("prepared")
    a.add_argument("zones")
    a.add_argument("out")
    a.add_argument("--species", default=DEFAULT_SPECIES)
    a = sub.add_parser("period-totals")
    a.add_argument("prepared")
    a.add_argument("out")
    a.add_argument("--start", default="02/21/2015")
    a.add_argument("--end", default="05/22/2015")
    a = sub.add_parser("range-report")
    a.add_argument("prepared")
    a.add_argument("out")
    a.add_argument("--start", default="02/21/2015")
    a.add_argument("--end", default="05/22/2015")
    a.add_argument("--box", nargs=4, type=float, default=[-120.0, 34.0, -118.0, 36.0])
    a = sub.add_parser("classify")
    a.add_argument("prepared")
    a.add_argument("out")
    a.add_argument("--seed", type=int, default=42)
    a = sub.add_parser("boundaries")
    a.add_argument("archives")
    a.add_argument("out")
    a.add_argument("--id-field", default="zone_id", help="attribute that identifies a zone")
    a.add_argument("--attributes", action="store_true", help="keep all other attributes")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"avimap-{args.job}").getOrCreate()
    if args.job == "prepare":
        from avimap.plans.prepare import prepare_observations

        prepare_observations(spark, args.sightings, args.zones, args.out, input_format="csv" if args.csv else "parquet")
    elif args.job == "share-layer":
        from avimap.plans.layers import export_share_layer

        export_share_layer(spark.read.parquet(args.prepared), spark.read.parquet(args.zones), args.out, args.species)
    elif args.job == "period-totals":
        from avimap.plans.species import species_totals_report

        species_totals_report(spark.read.parquet(args.prepared), args.out, args.start, args.end)
    elif args.job == "range-report":
        from avimap.plans.range_report import RangeQuery, space_time_range_report

        q = RangeQuery.parse(args.start, args.end, tuple(args.box))
        report = space_time_range_report(spark.read.parquet(args.prepared), args.out, q)
        print(report)
    elif args.job == "classify":
        from pyspark.sql import functions as F

        from avimap.plans import classify

        rows = classify.training_rows(spark.read.parquet(args.prepared))
        in_test = classify.hash_split(F.col("obs_id"), args.seed)
        train, test = rows.where(~in_test), rows.where(in_test)
        tuned = classify.tune_category_model(train, args.seed)
        summary = classify.prediction_summary(tuned, classify.score_rows(tuned.model, test), test, train.count())
        summary.write.mode("overwrite").parquet(args.out)
        tuned.model.write().overwrite().save(f"{args.out}-model")
    elif args.job == "boundaries":
        from avimap.plans.layers import ingest_boundaries

        ingest_boundaries(spark, args.archives, args.out, id_field=args.id_field, attributes=args.attributes)
    return 0


if __name__ == "__main__":
    sys.exit(main())
