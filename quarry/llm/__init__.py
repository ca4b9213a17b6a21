"""Preparing text corpora for language-model training.

Each module holds one step: main-text extraction from web pages, quality scoring, near-duplicate
detection, benchmark decontamination, source mixing, URL rules, license detection, token counts,
packed token files and vector search. ``quarry.llm.jobs`` applies them to a folder of tables.
"""
