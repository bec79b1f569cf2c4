"""End-to-end pipelines that turn loan data into saved models, reports and worklists."""
