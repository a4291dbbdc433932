"""Entry point for `python -m fleetlens` and spark-submit."""

from fleetlens.cli import main

if __name__ == "__main__":
    main()
