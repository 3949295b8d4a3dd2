"""Command-line interface for the corpus operators: run one on a directory of tables and write its full result."""

import argparse
from collections.abc import Sequence
from pathlib import Path

from stayline.llm import packing, queries
from stayline.session import build_session
from stayline.sources.workspace import Workspace


def rule_lines(path: str) -> list[str]:
    """Read rules from a local file, skipping blank lines and comments."""
    lines = map(str.strip, Path(path).read_text(encoding="utf-8").splitlines())
    return [line for line in lines if line and not line.startswith("#")]


# argparse settings for each option, keyed by the job parameter it sets.
OPTIONS = {
    "archives": {"required": True, "help": "folder that the WARC files are added to"},
    "capacity": {
        "type": int,
        "default": packing.DEFAULT_CAPACITY,
        "help": "tokens per sequence (%(default)s)",
    },
    "manifest": {"required": True, "help": "folder of the Merkle manifest"},
    "model_path": {
        "help": "SentencePiece model, if not the default one in TOKENIZER_DIR"
    },
    "rules": {
        "type": rule_lines,
        "required": True,
        "help": "local file of lines like 'block example.com/ads/'",
    },
}

# Maps each subcommand to its job function and option names.
JOBS = {
    "archive": (queries.archived_pages, ["archives"]),
    "urls": (queries.filtered_urls, ["rules"]),
    "toxicity": (queries.toxicity_scores, []),
    "languages": (queries.document_languages, []),
    "licences": (queries.document_licences, []),
    "near-duplicates": (queries.near_duplicate_groups, []),
    "fingerprints": (queries.document_anchors, []),
    "neighbours": (queries.nearest_vectors, []),
    "negatives": (queries.hard_negatives, []),
    "quality": (queries.document_quality, []),
    "manifest": (queries.document_proofs, ["manifest"]),
    "verify": (queries.verified_documents, ["manifest"]),
    "tokenize": (queries.document_tokens, ["model_path"]),
    "pack": (queries.packed_sequences, ["model_path", "capacity"]),
    "sequences": (queries.training_sequences, ["model_path", "capacity"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the path of its output table."""
    parser = argparse.ArgumentParser(prog="python -m stayline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of <name>.parquet tables"
        )
        subparser.add_argument(
            "--workspace", required=True, help="folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    args = parser.parse_args(argv)

    (job, options), workspace = JOBS[args.command], Workspace(
        build_session(args.master), args.workspace
    )
    job_kwargs = {option: getattr(args, option) for option in options}
    workspace.write(job.__name__, job(workspace.spark, args.tables, **job_kwargs))
    print(workspace.path(job.__name__))
