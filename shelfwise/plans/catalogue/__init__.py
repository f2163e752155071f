"""Item catalogue jobs: stock lists, prices, selections and duplicate detection."""
