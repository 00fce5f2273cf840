-- uses: archive
SELECT ECO, played_blitz, played_cls, played_bullet, total_played FROM popularity
