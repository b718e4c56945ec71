"""Run one job from the command line: ``python -m flowlens JOB DATA_DIR [--start S --end E --tz Z]``.

The job's result is computed (and its tables written where the job keeps
them) and the first rows are printed. ``--list`` prints the job names.
``--start``, ``--end`` and ``--tz`` choose the window of ``ops_duty_report``.
"""

from __future__ import annotations

import argparse
import inspect

from flowlens import jobs
from flowlens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    for option in ("start", "end", "tz"):
        parser.add_argument(f"--{option}", default=argparse.SUPPRESS)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    job = getattr(jobs, args.job)
    chosen = {o: vars(args)[o] for o in ("start", "end", "tz") if o in args}
    if not chosen.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no window")
    result = job(build_session(master=args.master), args.data_dir, **chosen)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
