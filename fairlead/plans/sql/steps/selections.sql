SELECT unnest(['everyone', 'hot', 'absent', 'local', 'narrow', 'nowhere']) AS selection
