"""Published data products: lead files, feeds, fair reports and partner audiences."""
