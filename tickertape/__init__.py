"""tickertape: a Spark-native engine for ranked market-snapshot histories.

Snapshots of ranked crypto assets arrive as JSON documents, either as lines of
landed API response files or as messages on a topic.  The engine refines them
into a typed, null-filled, audit-stamped history table, with the same code in
batch and in Structured Streaming, and answers dashboard and audit questions
over that history as distributed DataFrame plans.

Layout:
    schema       declared schemas of wire documents, topic rows and history
    functions    Column expressions: casts, ordering keys, display formats, JSON checks
    sources      readers and writers of topic rows, response lines and history tables
    operators    DataFrame -> DataFrame building blocks (refinement, analytics)
    plans        composed jobs: dashboard answers, history maintenance, catalogue
    streaming    Structured Streaming jobs with checkpointed, idempotent sinks
"""

__version__ = "0.1.0"
