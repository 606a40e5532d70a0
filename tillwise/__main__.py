"""Entry point for `python -m tillwise` and spark-submit."""

from tillwise.cli import main

if __name__ == "__main__":
    main()
