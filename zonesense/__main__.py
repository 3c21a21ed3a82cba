"""Entry point for ``python -m zonesense`` and for ``spark-submit``."""

from zonesense.cli import main

if __name__ == "__main__":
    main()
