"""Helpers for keeping Spark's generated code efficient on wide projections."""


def force_codegen_split(expr: str) -> str:
    """Wrap an expression so that Spark computes it in a separate generated method.

    Subexpression elimination extracts a repeated expression into its own method and evaluates it once.
    A single method with many long expressions would be slow to JIT-compile, or too large to compile at all.
    """
    return f"greatest({expr}, {expr})"
