"""Entry point for `python -m stayline.llm` and `spark-submit`."""

from stayline.llm.cli import main

if __name__ == "__main__":
    main()
