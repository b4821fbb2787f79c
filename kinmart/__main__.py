"""Entry point for ``python -m kinmart`` and ``spark-submit``."""

from kinmart.cli import main

if __name__ == "__main__":
    main()
