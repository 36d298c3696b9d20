"""The five engagement marts: by user, post, tag, location and posting time."""
