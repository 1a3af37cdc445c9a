"""vigia: PySpark analytics for keyword-collected social-media posts.

The package collects posts that mention a topic lexicon from a status stream,
splits them into post, author and place tables, and reports on them: busiest
hours, authors and their volume, common expressions, a mention graph with its
rankings, and trending hashtags over sliding windows. Every operation is a
function from DataFrames to DataFrames (or a Structured Streaming query), so
Catalyst plans and distributes all of the work.

Layout:
    schemas      declared schemas of the four entities and the default lexicon
    session      session defaults and the shared working folder
    functions    column expressions (tokens, lexicon rules, n-grams, dates, casts)
    sources      table loading, raw export lines, delimited writers
    operators    entity flattening, keyed selection, graph and window operators
    plans        end-to-end batch analyses, each runnable on a folder of tables
    streaming    the collector and the stateful stream analyses
"""

__all__ = ["schemas", "session"]
