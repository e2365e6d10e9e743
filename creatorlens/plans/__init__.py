"""The jobs: daily insights, rankings, dashboards, search, chat, normalisation, merges."""
