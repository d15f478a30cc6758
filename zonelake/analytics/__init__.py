"""Dashboard and audit reports built from raw tables in the lake or a source.

Like the drug report, they use cleansed claims (rows with a specialty) unless noted otherwise.
"""
