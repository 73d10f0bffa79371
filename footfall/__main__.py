"""CLI entry point for ``python -m footfall`` and ``spark-submit footfall/__main__.py``."""

from footfall.cli import main

if __name__ == "__main__":
    main()
