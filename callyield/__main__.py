"""Entry point for ``python -m callyield`` and ``spark-submit``."""

from callyield.cli import main

if __name__ == "__main__":
    main()
