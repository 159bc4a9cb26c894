"""Jobs spanning the three star schemas: refreshes, end-to-end runs, publishing, audits and the daily briefing."""
