"""Transform raw landed responses into pages, typed rows, stored tables and completeness audits."""
