"""The weather models: staging, dimensions, facts, summaries, scores and reports.

``StarSchema`` composes them lazily over a set of source tables; the
module-level functions named after each model take ``(spark, folder)``.
"""
