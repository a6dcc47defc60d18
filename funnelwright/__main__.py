"""Entry point for `python -m funnelwright` and for spark-submit."""

from funnelwright.cli import main

if __name__ == "__main__":
    main()
