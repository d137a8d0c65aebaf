"""Assets, addresses and sellers associated with lots."""
