"""The entry point for ``python -m travel_mart`` and for ``spark-submit``."""

from travel_mart.cli import main

if __name__ == "__main__":
    main()
