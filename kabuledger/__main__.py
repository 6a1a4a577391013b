"""Command line.

``python -m kabuledger list`` names the reports. ``python -m kabuledger run NAME ROOT OUT`` writes one as Parquet;
``python -m kabuledger write FILES ROOT OUT`` writes files for people: split_report_files (a spreadsheet file per
watch list), split_reports and dividend_screens (TSV folders per watch list), valuation_sheets (a TSV per portfolio), weekly_charts or quarantine.
"""

from __future__ import annotations

import sys


def main(argv: list[str]) -> int:
    from kabuledger.jobs import exports
    from kabuledger.jobs.catalog import JOBS

    if len(argv) >= 1 and argv[0] == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}\t{(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    writer = getattr(exports, f"write_{argv[1]}", None) if len(argv) == 4 and argv[0] == "write" else None
    if len(argv) == 4 and argv[0] == "run" and argv[1] in JOBS or writer:
        from pyspark.sql import SparkSession

        from kabuledger.plans.session import RECOMMENDED_CONF

        builder = SparkSession.builder.appName(f"kabuledger-{argv[1]}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
        if writer:
            writer(spark, argv[2], argv[3])
        else:
            JOBS[argv[1]](spark, argv[2]).write.mode("errorifexists").parquet(argv[3])
        return 0
    print(__doc__, file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
