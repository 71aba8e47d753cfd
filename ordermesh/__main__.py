"""Command line: ``python -m ordermesh <command> <location> [name]``.

Commands:

* ``build <location>``        -- build all models, print one row per model
* ``build-one <location> <model>`` -- rebuild one model from its stored parents
* ``quality <location>``      -- run the 62 data-quality rules, print failures
* ``job <location> <name>``   -- run one job and print its first rows

Run it with ``spark-submit`` on a cluster so the session takes the cluster's
settings; locally it starts a session with :func:`ordermesh.session.get_session`.
"""

from __future__ import annotations

import sys

from .plans import catalog, jobs
from .session import get_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in {"build", "build-one", "quality", "job"}:
        print(__doc__)
        return 2
    command, location = argv[0], argv[1]
    spark = get_session()
    if command == "build":
        catalog.build_all(jobs.context(spark, location)).show(40, truncate=False)
    elif command == "build-one":
        catalog.build_one(jobs.context(spark, location), argv[2]).show(truncate=False)
    elif command == "quality":
        report = jobs.run_quality_suite(spark, location)
        report.filter("NOT passed").orderBy("kind", "rule").show(100, truncate=False)
    else:
        getattr(jobs, argv[2])(spark, location).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
