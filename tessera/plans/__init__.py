"""Runnable jobs: each reads a dataset folder's tables, runs operators and
returns its result DataFrame, writing any text or table outputs it promises
to a folder (by default a fresh one under the session's checkpoint root)."""
