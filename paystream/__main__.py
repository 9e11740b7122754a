"""Run one job over a folder of tables and write its result as Parquet.

    python -m paystream <job> <data_dir> <output_dir> [--master local[8]] [--checkpoint-dir DIR]
    python -m paystream --list
"""

from __future__ import annotations

import argparse
import inspect

from paystream.plans import reports, streams


def jobs() -> dict:
    found = {}
    for module in (reports, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="paystream")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    from paystream.session import build_session

    spark = build_session(f"paystream-{args.job}", args.master, checkpoint_dir=args.checkpoint_dir)
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
