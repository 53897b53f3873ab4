"""Run one job over a folder of tables and write its result.

    python -m pvrelay <job> <tables_dir> <out_dir> [--format parquet|json]

``<out_dir>`` must not exist yet; nothing is overwritten.
``<job>`` is any function of :mod:`pvrelay.plans.batch`, :mod:`pvrelay.plans.codec` or
:mod:`pvrelay.plans.streams` (for example ``registrations_to_commands`` or
``live_channels_after_translation``).
"""

from __future__ import annotations

import argparse

from pvrelay.config import build_session
from pvrelay.plans import batch, codec, streams


def find_job(name: str):
    """The job function called ``name`` in the batch, codec or stream plans."""
    for module in (batch, codec, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point; see the module docstring."""
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("tables_dir")
    p.add_argument("out_dir")
    p.add_argument("--format", default="parquet", choices=["parquet", "json"])
    a = p.parse_args(argv)
    job = find_job(a.job)
    spark = build_session(f"pvrelay-{a.job}")
    job(spark, a.tables_dir).write.mode("errorifexists").format(a.format).save(a.out_dir)
    spark.stop()


if __name__ == "__main__":
    main()
