"""Structured Streaming versions of the repeated warehouse loads.

Extracts arrive as files; each micro-batch is folded into stored tables with ``foreachBatch``. Spark
checkpoints what was read, and a small log beside the target says which extracts have been applied, so
a batch repeated after a failure changes nothing and a stopped query resumes where it left off.
"""
