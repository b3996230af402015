"""Operators that prepare text corpora for language-model training."""

from deskflow.session import run_on_executors

run_on_executors(__name__)
