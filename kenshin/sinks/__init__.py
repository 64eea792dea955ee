"""Writers: named XML files, JSON snapshots and ZIP submissions."""
