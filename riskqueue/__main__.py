"""Entry point for `python -m riskqueue` and `spark-submit`."""

from riskqueue.cli import main

if __name__ == "__main__":
    main()
