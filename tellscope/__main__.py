"""Run a job with `python -m tellscope`, or pass this file to `spark-submit`."""

from tellscope.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
