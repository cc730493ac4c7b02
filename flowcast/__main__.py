"""Entry point for `python -m flowcast`, also usable as the `spark-submit` application file."""

from flowcast.cli import main

if __name__ == "__main__":
    main()
